import hashlib

from speechlink.llm import exact_copies


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def check(found, rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(lowered(text), []).append(key)
    assert len(found) == len(rows)
    for r in found:
        text = next(t for t, keys in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        keys = groups[text]
        assert r.doc_id in keys and r.group_size == len(keys) and r.keep_id == max(k for k in keys if k is not None)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_odd_rows(odd_docs):
    check(exact_copies.exact_copies(odd_docs).collect(), [(r.doc_id, r.text) for r in odd_docs.collect()])
    kept = exact_copies.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns and len({lowered(r.text) for r in kept.collect()}) == kept.count()
    assert exact_copies.exact_copies(odd_docs.limit(0)).collect() == []


def test_only_ascii_letters_are_lowered(spark, scratch):
    rows = [(1, "É A"), (2, "é a"), (3, "É a"), (4, "A"), (5, "a"), (6, None), (7, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/t")
    found = {r.doc_id: r.keep_id for r in exact_copies.exact_copies(spark.read.parquet(f"{scratch}/t")).collect()}
    assert found == {1: 3, 2: 2, 3: 3, 4: 5, 5: 5, 6: 7, 7: 7}


def test_state_goes_on_from_an_earlier_run(spark, scratch):
    first, second = [(k, f"text {k % 5}") for k in range(20)], [(k, f"Text {k % 7}") for k in range(20, 40)]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/{name}")
    exact_copies.exact_copies(spark.read.parquet(f"{scratch}/a"), base=f"{scratch}/base", files_per_batch=1).collect()
    found = exact_copies.exact_copies(spark.read.parquet(f"{scratch}/b"), base=f"{scratch}/base", files_per_batch=2).collect()
    check(found, first + second)
