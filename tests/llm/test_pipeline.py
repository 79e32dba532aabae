import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=40):
    short = ["the", "and", "of", "in", "to", "a", "was", "it"]
    return " ".join(f"{short[(seed + i) % 8]} thing{seed * 131 + i * i}" for i in range(n)) + "."


def test_stages_in_turn(spark):
    texts = {i: prose(i) for i in range(40)}
    texts |= {50: texts[1].upper(), 51: texts[2] + " more", 52: "### $$$ %%% " * 30, 53: "short", 54: None}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in texts.items()] + [(7, texts[7], "en", "s1", 0)], SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, "").checkpoint()
        left[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
        assert name == "encoding" or docs.columns == columns
    clean = sorted([*range(40), 7, 50, 51])
    assert left["quality rules"] == clean
    assert left["exact copies"] == sorted({*range(40), 50, 51} - {1})
    assert left["near copies"] == sorted({*range(40), 50} - {1})
    assert set(left["source mix"]) == set(left["near copies"]) and left["encoding"] == left["source mix"]
    assert docs.where("n_tokens > 0").count() == docs.count()


def test_foreign_columns_pass_through_all_stages(spark):
    names = ["words", "n_words", "common_words", "kept", "pass", "position", "row", "keep_id"]
    docs = spark.createDataFrame([(i, prose(i), "en", "s", 0, *[f"{name} {i}" for name in names]) for i in range(12)],
                                 ", ".join([SCHEMA, *[f"{name} string" for name in names]]))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    rows = docs.collect()
    assert {r["doc_id"] for r in rows} == set(range(12))
    assert all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in names)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0
