"""The whole pipeline over a small folder of tables."""

import corpus_pipeline

# Texts and the credential are made up for this test.
ITEM = " ".join(f"question{i}" for i in range(20))


def story(seed: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 500}" for i in range(60))


def test_pipeline_keeps_clean_documents(spark, scratch):
    texts = {i: story(i) for i in range(1, 200)}
    toxic = {i for i in texts if i % 5 == 0}
    texts |= {i: texts[i] + " nasty vile words" for i in toxic}
    texts |= {300: texts[1], 301: texts[2] + " " + ITEM, 302: texts[3][::-1] + " token = 0123456789abcdef0123", 303: None, 304: ""}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(1, 200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # The score is learnt from some 160 labels here, so a single miss is possible.
    assert len(toxic & set(kept)) <= 0.05 * len(toxic)
    assert 300 not in kept and 301 not in kept  # a copy, and a text with a benchmark item
    assert {i for i in range(1, 200) if i not in toxic} <= set(kept)
    assert "0123456789abcdef" not in kept[302]["decoded"].replace("</w>", "").replace(" ", "")
    assert len({303, 304} & set(kept)) == 1  # two empty texts are copies
    assert kept[1]["n_tokens"] == len(kept[1]["token_ids"]) > 0
