"""Fetched pages: validity, ids from URLs, link resolution, the listing index,
and field extraction from article pages.

Extraction is row-local regular-expression work on each page (JVM-side,
no Python workers). The listing index needs two small shuffles: choosing
one fetch per page number, and the first occurrence of every id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlink.functions import html as H
from speechlink.functions.dates import parse_long_date
from speechlink.functions.ids import id_from_url, norm_id
from speechlink.functions.text import clean_lines, word_count
from speechlink.operators.ranking import dense_position, first_per_group
from speechlink.plans import sqltext as Q
from speechlink.session import path_exists, source_path
from speechlink.sources.tables import speech_rows, table, written


def valid_article(df: DataFrame) -> Column:
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & H.is_valid_page(F.col("html"))


def valid_pages(spark: SparkSession, folder: str) -> DataFrame:
    art = table(spark, folder, "article_pages")
    lst = table(spark, folder, "listing_pages")
    a = art.select(F.lit("article").alias("kind"), F.col("page_id").alias("fetch_id"), valid_article(art).alias("valid"))
    b = lst.select(F.lit("listing").alias("kind"), F.col("listing_id").alias("fetch_id"), H.is_valid_page(F.col("html")).alias("valid"))
    return a.unionByName(b)


VALID_PAGES_SQL = """
SELECT 'article' AS kind, page_id AS fetch_id,
       coalesce(http_status = 200 AND html IS NOT NULL AND length(html) >= 200
                AND NOT contains(html, '/TSPD/') AND NOT contains(html, 'Please enable JavaScript'), false) AS valid
FROM article_pages
UNION ALL
SELECT 'listing', listing_id,
       coalesce(html IS NOT NULL AND length(html) >= 200
                AND NOT contains(html, '/TSPD/') AND NOT contains(html, 'Please enable JavaScript'), false)
FROM listing_pages
"""


def speech_id_from_url(spark: SparkSession, folder: str) -> DataFrame:
    art = table(spark, folder, "article_pages").select(
        F.lit("article_pages").alias("source"), F.col("page_id").cast("string").alias("row_ref"), "url")
    rec = speech_rows(spark, folder).select(F.lit("speech_records").alias("source"), F.trim(F.col("id")).alias("row_ref"), "url")
    df = art.unionByName(rec)
    return df.withColumn("url_id", id_from_url(F.col("url")))


def _url_id_sql(u: str) -> str:
    path = f"regexp_replace(regexp_replace({u}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*', ''), '[?#].*$', '')"
    d = f"regexp_extract({path}, '([0-9]+)[^0-9]*$', 1)"
    return f"(CASE WHEN {d} = '' THEN NULL ELSE {d} END)"


SPEECH_ID_FROM_URL_SQL = f"""
SELECT 'article_pages' AS source, CAST(page_id AS VARCHAR) AS row_ref, url, {_url_id_sql('url')} AS url_id FROM article_pages
UNION ALL
SELECT 'speech_records', trim(id), url, {_url_id_sql('url')} FROM speech_records WHERE {Q.not_header()}
"""

# ---------------------------------------------------------------- links


def host_of(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)", 1)


def link_host(raw: Column) -> Column:
    """The host a link names itself, NULL for a link within the site."""
    decoded = F.replace(raw, F.lit("&amp;"), F.lit("&"))
    return F.when(decoded.rlike(r"^https?://"), host_of(decoded)).when(decoded.startswith("//"), F.regexp_extract(decoded, r"^//([^/]*)", 1))


def corpus_hosts(hosts: DataFrame) -> DataFrame:
    """The host of each corpus: the most frequent ``host`` among its links (one row per corpus)."""
    return busiest_hosts(host_counts(hosts))


def host_counts(hosts: DataFrame) -> DataFrame:
    """(corpus, host, n) of the links that name a host."""
    return hosts.select("corpus", "host").filter(F.col("host").isNotNull() & (F.col("host") != "")).groupBy("corpus", "host").agg(F.count(F.lit(1)).alias("n"))


def busiest_hosts(counts: DataFrame) -> DataFrame:
    """(corpus, corpus_host) with the most links, ties to the first by name."""
    return first_per_group(counts, ["corpus"], [F.col("n").desc(), F.col("host")]).select("corpus", F.col("host").alias("corpus_host"))


def resolve(raw: Column, corpus_host: Column, protocol_relative: str) -> Column:
    """Absolute URL of a link: &amp; decoded; absolute kept; '//x' gets ``protocol_relative``; '/p' and 'p' go on the corpus host."""
    u = F.replace(raw, F.lit("&amp;"), F.lit("&"))
    return (
        F.when(u.rlike(r"^https?://"), u)
        .when(u.startswith("//"), F.concat(F.lit(protocol_relative + ":"), u))
        .when(u.startswith("/"), F.concat(F.lit("https://"), corpus_host, u))
        .otherwise(F.concat(F.lit("https://"), corpus_host, F.lit("/"), u))
    )


def page_links(pages: DataFrame, pattern: str) -> DataFrame:
    return pages.select("listing_id", "corpus", F.posexplode(H.all_matches(F.col("html"), pattern, 1)).alias("position", "quoted")).select(
        "listing_id", "corpus", F.col("position").cast("int"), H.unquote(F.col("quoted")).alias("raw_href"))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every <a href> on listing pages resolved to an absolute URL."""
    links = page_links(table(spark, folder, "listing_pages"), H.A_HREF)
    hosts = corpus_hosts(links.withColumn("host", link_host(F.col("raw_href"))))
    # one host row per corpus: broadcast, so links are never shuffled on a 4-value key
    out = links.join(F.broadcast(hosts), "corpus", "left").withColumn("abs_url", resolve(F.col("raw_href"), F.col("corpus_host"), "http"))
    return out.select("listing_id", "position", "raw_href", "abs_url", host_of(F.col("abs_url")).alias("host"))


# ---------------------------------------------------------------- listing index

EMPTY_RUN_TO_STOP = 2


def parse_listing(listing: DataFrame) -> DataFrame:
    """Every listing fetch with its item links and the hosts its links name, in place of its HTML."""
    html = F.when(H.is_valid_page(F.col("html")), F.col("html"))
    hrefs = lambda pattern: F.transform(H.all_matches(html, pattern, 1), H.unquote)
    return listing.select("listing_id", "corpus", "run_id", "page_num", "fetched_at", html.isNotNull().alias("valid"),
                          hrefs(H.ITEM_LINK).alias("items"), F.filter(F.transform(hrefs(H.A_HREF), link_host), lambda h: h.isNotNull()).alias("hosts"))


def listing_items(parsed: DataFrame) -> DataFrame:
    """Item links of the chosen fetch of each (run, page number) with resolved URL and id.

    Valid fetches only; repeated fetches of a page number count once
    (earliest fetched_at, then smallest listing_id).
    """
    valid = parsed.filter("valid")
    hosts = corpus_hosts(valid.select("corpus", F.explode("hosts").alias("host")))
    chosen = first_per_group(valid.drop("hosts"), ["run_id", "page_num"], [F.col("fetched_at"), F.col("listing_id")])
    items = chosen.select("corpus", "run_id", "page_num", "listing_id", F.posexplode("items").alias("position", "raw_href")).join(F.broadcast(hosts), "corpus", "left")
    items = items.withColumn("url", resolve(F.col("raw_href"), F.col("corpus_host"), "https")).withColumn("id", id_from_url(F.col("url")))
    return items.select("corpus", "run_id", "page_num", "listing_id", F.col("position").cast("int"), "url", "id")


def cut_runs(listing: DataFrame, items: DataFrame) -> DataFrame:
    """Items of pages before the first two consecutive empty page numbers of each run.

    Page numbers 1..max of a run are enumerated, so a number with no valid
    fetch counts as empty. An empty page is joined with the one after it, so no
    task holds a whole run.
    """
    runs = listing.groupBy("run_id").agg(F.max("page_num").alias("max_page"))
    numbers = runs.select("run_id", F.explode(F.sequence(F.lit(1), F.col("max_page"))).alias("page_num"))
    empty = numbers.join(items.filter(F.col("id").isNotNull()).select("run_id", "page_num"), ["run_id", "page_num"], "left_anti")
    twice = empty.join(empty.select("run_id", (F.col("page_num") - 1).alias("page_num")), ["run_id", "page_num"], "left_semi")
    cutoff = twice.groupBy("run_id").agg(F.min("page_num").alias("cutoff"))
    # one cutoff row per crawl run: broadcast, so items never shuffle on the few run ids
    kept = items.join(F.broadcast(cutoff), "run_id", "left")
    return kept.filter(F.col("cutoff").isNull() | (F.col("page_num") < F.col("cutoff"))).drop("cutoff")


def index_of(listing: DataFrame) -> DataFrame:
    """One row per (corpus, id) from its first occurrence (page number, position, run)."""
    return index_of_parsed(parse_listing(listing))


def index_of_parsed(parsed: DataFrame) -> DataFrame:
    items = cut_runs(parsed, listing_items(parsed)).filter(F.col("id").isNotNull())
    first = first_per_group(items, ["corpus", "id"], [F.col("page_num"), F.col("position"), F.col("run_id")])
    return first.select("corpus", "id", "url", "page_num", "position")


def update_listing_index(spark: SparkSession, listing: DataFrame, base: str) -> DataFrame:
    """Add listing fetches to the parsed pages kept under ``base`` and write the index of all of them anew.

    Only fetches not seen before are parsed and stored. The index follows from
    the stored pages, so an id that turns up on an earlier page later moves
    there, and pages in any order give one result.
    """
    path = f"{base}/pages"
    fresh = listing.join(spark.read.parquet(path).select("listing_id"), "listing_id", "left_anti") if path_exists(spark, path) else listing
    parse_listing(fresh).write.mode("append").parquet(path)
    return written(index_of_parsed(spark.read.parquet(path)), "listing_index_versions")


def listing_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Speech-id index of the archive listing pages, written as a table."""
    return update_listing_index(spark, table(spark, folder, "listing_pages"), source_path(spark, "listing_index", folder))


PAGE_INDEX_HOSTS = {"s1_en": "www.state-portal.example", "s1_ru": "ru.www.state-portal.example"}


def page_link_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct speech link of every listing page of source 1, so a speech that moved keeps each appearance.

    The index is a table that later runs extend by the links it lacks.
    """
    host = F.element_at(F.create_map(*[F.lit(x) for pair in PAGE_INDEX_HOSTS.items() for x in pair]), F.col("corpus"))
    pages = parse_listing(table(spark, folder, "listing_pages").filter(F.col("corpus").isin(*PAGE_INDEX_HOSTS))).filter("valid")
    links = pages.select("corpus", "page_num", F.explode("items").alias("href")).select("corpus", "page_num", resolve(F.col("href"), host, "https").alias("url"))
    links = links.select("corpus", "page_num", id_from_url(F.col("url")).alias("id"), "url").filter("id is not null")
    path = source_path(spark, "page_link_index", folder)
    fresh = links.subtract(spark.read.schema(links.schema).parquet(path)) if path_exists(spark, path) else links.distinct()
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(links.schema).parquet(path)


def pending_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """Index ids of a corpus with no scraped record yet, in index order, so a scrape can resume."""
    index = index_of(table(spark, folder, "listing_pages"))
    done = speech_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id")).filter(F.col("id").isNotNull())
    todo = index.join(done, ["corpus", "id"], "left_anti").filter(F.trim(F.col("id")) != "")
    ranked = dense_position(todo, ["corpus"], ["page_num", "position", "id"], "_pos")
    return ranked.select("corpus", "id", "url", (F.col("_pos") + 1).cast("bigint").alias("order_no"))


# ---------------------------------------------------------------- article pages


def article_field_columns(with_title: bool = True) -> list[Column]:
    """Speech id, title, date, time, place and image count of a page, as columns over ``url`` and ``html``."""
    html = F.col("html")
    dt = H.attr(H.first_group(html, H.TIME_TAG, 0), "datetime")
    p_date = H.text_of(H.first_group(html, H.DATE_P))
    p_date = F.when(p_date.rlike(r"^\p{L}+ \d{1,2}, \d{4}$"), p_date)
    date_from_dt = F.try_to_date(F.substring(dt, 1, 10), "yyyy-MM-dd")
    title = [H.page_title(html).alias("title")] if with_title else []
    return [
        id_from_url(F.col("url")).alias("speech_id"), *title,
        F.when(dt.isNotNull(), date_from_dt).otherwise(parse_long_date(p_date).date_value).alias("pub_date"),
        F.nullif(F.regexp_extract(dt, r"T(\d{2}:\d{2})", 1), F.lit("")).alias("pub_time"),
        H.text_of(H.first_group(html, H.PLACE_DIV)).alias("place"),
        H.n_images(html).alias("n_images"),
    ]


def article_fields(df: DataFrame) -> DataFrame:
    return df.select("page_id", *article_field_columns())


def valid_articles(spark: SparkSession, folder: str) -> DataFrame:
    art = table(spark, folder, "article_pages")
    return art.filter(valid_article(art))


def article_fields_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Title, date, time, place and image count of every valid article fetch."""
    return article_fields(valid_articles(spark, folder))


def bold_names(html: Column) -> Column:
    snippets = H.all_matches(html, H.BOLD_SNIPPET, 1)
    texts = F.transform(snippets, lambda s: F.regexp_replace(s, r"<[^>]*>", ""))
    names = F.transform(F.filter(texts, lambda s: s.contains(":")), lambda s: F.trim(F.substring_index(s, ":", 1)))
    return F.array_distinct(F.filter(names, lambda s: s != ""))


def bold_speakers(spark: SparkSession, folder: str) -> DataFrame:
    art = table(spark, folder, "article_pages").filter(F.col("html").isNotNull())
    return art.select("page_id", bold_names(F.col("html")).alias("names"))


# Tag headings and the list each routes to, checked in this order (lower-cased heading contains a word).
TAG_ROUTES = [("geography", ["geograph", "географ"]), ("topics", ["topic", "тем"]), ("persons", ["person", "персон", "лица"])]


def tag_groups(html: Column) -> Column:
    """array<struct<kind, tags>> of the <h3> groups inside <div class="tags">, in page order."""
    div = H.first_group(html, H.TAGS_DIV)
    parts = F.filter(F.split(F.coalesce(div, F.lit("")), r"(?i)<h3\b[^>]*>"), lambda _, i: i > 0)

    def route(heading: Column) -> Column:
        h = F.lower(heading)
        expr = F.lit(None).cast("string")
        for kind, words in reversed(TAG_ROUTES):
            cond = None
            for w in words:
                cond = h.contains(w) if cond is None else (cond | h.contains(w))
            expr = F.when(cond, F.lit(kind)).otherwise(expr)
        return expr

    def group(part: Column) -> Column:
        heading = H.text_of(F.substring_index(part, "</h3>", 1))
        links = F.transform(F.regexp_extract_all(part, F.lit(r"(?is)<a\b[^>]*>(.*?)</a>"), 1), lambda t: H.text_of(t))
        return F.struct(route(heading).alias("kind"), links.alias("tags"))

    return F.transform(parts, group)


def tag_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Tag links of each page routed to geography, topics or persons by their heading."""
    art = table(spark, folder, "article_pages").filter(F.col("html").isNotNull()).select("page_id", tag_groups(F.col("html")).alias("g"))
    kinds = F.array(*[F.lit(k) for k, _ in TAG_ROUTES])
    per_kind = F.transform(kinds, lambda k: F.struct(k.alias("kind"), F.array_distinct(F.filter(
        F.flatten(F.transform(F.filter("g", lambda x: x["kind"] == k), lambda x: x["tags"])), lambda t: t != "")).alias("tags")))
    return art.select("page_id", F.explode(per_kind).alias("r")).select("page_id", "r.kind", "r.tags").filter(F.size("tags") > 0)


def photo_count(html: Column) -> Column:
    text = H.first_group(html, H.GALLERY_LINK)
    phrase = F.regexp_extract(text, r"(?iu)(\d+)\s+(?:photos?|фото)", 1)
    digits = F.regexp_replace(text, r"\D", "")
    return F.when(text.isNull(), F.lit(None).cast("int")).when(phrase != "", phrase.try_cast("int")).when(digits != "", digits.try_cast("int"))


def declared_photo_count(spark: SparkSession, folder: str) -> DataFrame:
    art = table(spark, folder, "article_pages").filter(F.col("html").isNotNull())
    return art.select("page_id", photo_count(F.col("html")).alias("declared"))


def page_images(html: Column) -> Column:
    """array<struct<src, caption>> of the <img> tags of a page, in page order."""
    tokens = H.all_matches(html, H.FIGURE_OR_IMG, 0)

    def expand(tok: Column) -> Column:
        cap = H.first_group(tok, H.FIGCAPTION)
        in_figure = F.transform(H.all_matches(tok, H.IMG_TAG, 0), lambda img: F.struct(img.alias("tag"), cap.alias("figcaption")))
        return F.when(F.lower(tok).startswith("<figure"), in_figure).otherwise(
            F.array(F.struct(tok.alias("tag"), F.lit(None).cast("string").alias("figcaption"))))

    def choose(e: Column) -> Column:
        tag = e["tag"]
        srcset_first = F.regexp_extract(F.trim(H.attr(tag, "srcset")), r"^([^\s,]+)", 1)
        src = F.coalesce(H.nonblank(H.attr(tag, "src")), H.nonblank(H.attr(tag, "data-src")), H.nonblank(srcset_first))
        caption = F.coalesce(H.nonblank(H.text_of(e["figcaption"])), H.nonblank(H.attr(tag, "alt")), H.nonblank(H.attr(tag, "title")), F.lit(""))
        return F.struct(src.alias("src"), caption.alias("caption"))

    return F.transform(F.flatten(F.transform(tokens, expand)), choose)


def caption_choice(spark: SparkSession, folder: str) -> DataFrame:
    art = table(spark, folder, "article_pages").filter(F.col("html").isNotNull())
    return art.select("page_id", F.posexplode(page_images(F.col("html"))).alias("position", "img")).select(
        "page_id", F.col("position").cast("int"), "img.src", "img.caption")


def append_gallery_images(spark: SparkSession, folder: str) -> DataFrame:
    """Images of each valid article page followed by those of its photo-gallery page, numbered on.

    The gallery page is the fetch whose URL path equals the page's gallery
    link; the two image lists are joined on that path and concatenated, so
    numbering continues from the main page's count.
    """
    art = valid_articles(spark, folder)
    path = F.regexp_replace(F.regexp_replace(F.col("url"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", ""), r"[?#].*$", "")
    pages = art.select("page_id", "corpus", id_from_url(F.col("url")).alias("speech_id"),
                       F.regexp_replace(path, "/$", "").alias("path"),
                       F.regexp_replace(F.regexp_replace(H.first_group(F.col("html"), H.GALLERY_HREF), r"^(?:https?:)?//[^/]*", ""), "/$", "").alias("gallery_path"),
                       page_images(F.col("html")).alias("imgs"))
    gallery = pages.select(F.col("corpus").alias("g_corpus"), F.col("path").alias("g_path"), F.col("imgs").alias("g_imgs"),
                           F.col("page_id").alias("g_page_id"))
    gallery = first_per_group(gallery, ["g_corpus", "g_path"], [F.col("g_page_id")]).drop("g_page_id")
    # a page without a gallery looks for its own number, which is no path, so that these pages spread over all tasks
    wanted = F.coalesce("gallery_path", F.col("page_id").cast("string"))
    main = pages.filter(~F.coalesce(pages["path"].rlike(r"/photos?/"), F.lit(False))).withColumn("gallery_path", wanted)
    joined = main.join(gallery, (main["corpus"] == gallery["g_corpus"]) & (main["gallery_path"] == gallery["g_path"]), "left")
    tagged = F.concat(
        F.transform("imgs", lambda i: F.struct(i["src"].alias("src"), i["caption"].alias("caption"), F.lit("main").alias("origin"))),
        F.coalesce(F.transform("g_imgs", lambda i: F.struct(i["src"].alias("src"), i["caption"].alias("caption"), F.lit("gallery").alias("origin"))),
                   F.array().cast("array<struct<src:string,caption:string,origin:string>>")),
    )
    return joined.select("page_id", "speech_id", F.posexplode(tagged).alias("position", "img")).select(
        "page_id", "speech_id", F.col("position").cast("int"), "img.src", "img.caption", "img.origin")


BODY_BLOCK = r"(?is)<(p|li|blockquote|h2|h3)\b[^>]*>(.*?)(?=</?(?:p|li|ul|ol|blockquote|h1|h2|h3|div|figure|article|section|nav|aside|footer)\b|$)"
STRIP_BLOCKS = r"(?is)<(nav|aside|script|style|figure)\b.*?</\1>|<div\b[^>]*class\s*=\s*[\"']tags[\"'][^>]*>.*?</div>"


def body_text(html: Column) -> Column:
    """Paragraph text of the article (p, li, blockquote, h2, h3), side blocks removed, joined by blank lines."""
    art = F.coalesce(H.first_group(html, r"(?is)<article\b[^>]*>(.*)</article>"), html)
    cleaned = F.regexp_replace(art, STRIP_BLOCKS, " ")
    blocks = F.transform(H.all_matches(cleaned, BODY_BLOCK, 2), lambda b: H.text_of(b))
    return clean_lines(F.array_join(F.filter(blocks, lambda b: b != ""), "\n\n"))


def article_record_extract(spark: SparkSession, folder: str) -> DataFrame:
    """A full speech record from every valid article fetch."""
    art = valid_articles(spark, folder)
    html = F.col("html")
    title_tag = H.text_of(H.first_group(html, H.TITLE_TAG))
    # every field comes from the same row in one projection: no join of the page table with itself
    rec = art.select(
        "page_id", "corpus", F.regexp_replace(F.col("url"), r"[?#].*$", "").alias("url"), "fetched_at",
        *article_field_columns(with_title=False),
        F.coalesce(H.page_title(html), F.regexp_replace(title_tag, r"\s+-\s+[^-]*$", "")).alias("title"),
        H.text_of(H.first_group(html, H.META_DESC)).alias("page_summary"),
        body_text(html).alias("full_text"),
        bold_names(html).alias("speakers"),
        tag_groups(html).alias("_tags"),
        page_images(html).alias("_imgs"),
        photo_count(html).alias("declared_images_count"),
    )

    def tags_of(kind: str) -> Column:
        return F.array_distinct(F.filter(F.flatten(F.transform(F.filter("_tags", lambda x: x["kind"] == kind), lambda x: x["tags"])), lambda t: t != ""))

    return rec.select(
        "page_id", "corpus", "speech_id", "url", "fetched_at", "title", "page_summary", "full_text",
        word_count(F.col("full_text")).alias("full_text_word_count"), "pub_date", "pub_time", "place", "speakers",
        tags_of("geography").alias("declared_geography"), tags_of("topics").alias("declared_topics"),
        tags_of("persons").alias("declared_persons"),
        F.transform("_imgs", lambda i: i["src"]).alias("image_sources"),
        F.transform("_imgs", lambda i: i["caption"]).alias("image_captions"),
        F.col("n_images").alias("saved_images_count"), "declared_images_count",
        (F.col("declared_images_count") - F.col("n_images")).alias("missing_images_count"),
    )
