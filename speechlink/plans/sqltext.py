"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, in plain DuckDB SQL over the input tables, what a
job returns; tests compare each job with it. These helpers keep repeated
expressions (id normalization, header filters) identical everywhere.
"""


def strip_zeros(d: str) -> str:
    return f"(CASE WHEN ltrim({d}, '0') = '' THEN '0' ELSE ltrim({d}, '0') END)"


def norm_id(x: str) -> str:
    t = f"trim({x})"
    last = f"regexp_extract({t}, '([0-9]+)[^0-9]*$', 1)"
    dot0 = f"regexp_extract({t}, '^([0-9]+)\\.0$', 1)"
    return (
        f"(CASE WHEN {t} IS NULL OR lower({t}) IN ('', 'id', 'nan', 'none') THEN NULL "
        f"WHEN {dot0} <> '' THEN {strip_zeros(dot0)} "
        f"WHEN {last} = '' THEN NULL ELSE {strip_zeros(last)} END)"
    )


def not_header(x: str = "id") -> str:
    return f"coalesce(trim({x}) NOT IN ('ID', 'id'), true)"


def not_header_ta(x: str = "id") -> str:
    return f"coalesce(trim({x}) <> 'ID', true)"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def best_rows() -> str:
    """best_row_per_speech as a subquery (corpus, id, top_topic, top_prob, topic_keywords, url)."""
    nid = norm_id("id")
    return f"""(SELECT corpus, id, top_topic, top_prob, topic_keywords, url FROM (
        SELECT corpus, {nid} AS id, top_topic, {nan_null('top_prob')} AS top_prob, topic_keywords, url,
               row_number() OVER (PARTITION BY corpus, {nid}
                                  ORDER BY {nan_null('top_prob')} DESC NULLS LAST, top_topic ASC NULLS LAST) AS rn
        FROM topic_assignments WHERE {not_header_ta()} AND {nid} IS NOT NULL) WHERE rn = 1)"""


# Unicode white space (Java's (?U)\s), spelled out because RE2's \s is ASCII-only.
WS_CLASS = "[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def clean_flat(x: str) -> str:
    """NBSP and tags to spaces, Unicode white space collapsed, ends trimmed, NULL to ''."""
    return (f"coalesce(trim(regexp_replace(regexp_replace(replace({x}, chr(160), ' '), '<[^>]+>', ' ', 'g'), "
            f"'{WS_CLASS}+', ' ', 'g'), ' '), '')")


def json_list_ok(x: str) -> str:
    return f"(json_valid({x}) AND json_type(CAST({x} AS JSON)) = 'ARRAY')"


def vnorm(x: str) -> str:
    """Euclidean norm of a list, in double precision."""
    return f"sqrt(list_sum(list_transform(CAST({x} AS DOUBLE[]), lambda e: e * e)))"


def vunit(x: str) -> str:
    """x / |x|, a zero norm counted as 1 (a zero vector stays zero)."""
    n = vnorm(x)
    return f"list_transform(CAST({x} AS DOUBLE[]), lambda e: e / (CASE WHEN {n} = 0 THEN 1 ELSE {n} END))"


def vdot(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[])), lambda p: p[1] * p[2]))"


def vmean(rows: str, keys: str, vec: str, count_as: str) -> str:
    """Component-wise mean of ``vec`` per ``keys`` over subquery ``rows``, with the row count."""
    return f"""(SELECT {keys}, CAST(max(_n) AS INTEGER) AS {count_as}, list(_x ORDER BY _k) AS {vec} FROM (
        SELECT {keys}, _k, avg(_x) AS _x, count(*) AS _n FROM (
            SELECT {keys}, UNNEST(range(1, len({vec}) + 1)) AS _k, UNNEST(CAST({vec} AS DOUBLE[])) AS _x FROM {rows})
        GROUP BY ALL) GROUP BY ALL)"""


def prompt_ensemble_rows() -> str:
    """Unit mean of the unit prompt vectors 0-4 per (corpus, topic_id)."""
    p = "(SELECT DISTINCT corpus, topic_id, prompt_no, embedding FROM prompt_vectors WHERE prompt_no BETWEEN 0 AND 4)"
    m = vmean(f"(SELECT corpus, topic_id, {vunit('embedding')} AS embedding FROM {p})", "corpus, topic_id", "embedding", "n_prompts")
    return f"(SELECT corpus, topic_id, n_prompts, {vunit('embedding')} AS embedding FROM {m})"


def image_probability_rows() -> str:
    """(corpus, speech_id, image_path, topic_id, probability): softmax of 100 x cosine per image."""
    img = ("(SELECT speech_id, image_path, split_part(image_path, '/', 2) AS corpus, embedding "
           "FROM image_files WHERE embedding IS NOT NULL)")
    s = (f"SELECT i.corpus, speech_id, image_path, t.topic_id, 100 * {vdot(vunit('i.embedding'), 't.embedding')} AS s "
         f"FROM {img} i JOIN {prompt_ensemble_rows()} t ON t.corpus = i.corpus")
    e = f"SELECT *, exp(s - max(s) OVER (PARTITION BY image_path)) AS e FROM ({s})"
    return f"(SELECT corpus, speech_id, image_path, topic_id, e / sum(e) OVER (PARTITION BY image_path) AS probability FROM ({e}))"
