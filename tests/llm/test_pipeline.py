"""The corpus pipeline over small tables made by the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

INSULTS = ["dunce", "oaf", "twit"]  # mild ones, made up for the test


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n))
    clean = {i: text(150) for i in range(200)}
    toxic = {i: f"{text(40)} " + " ".join(f"{rng.choice(INSULTS)} {text(6)}" for _ in range(9)) for i in range(200, 260)}
    passage = text(30)
    odd = {300: clean[0], 301: clean[1] + " end", 302: f"{text(80)} {passage} {text(80)}", 303: f"{text(90)} kim@example.org {text(90)}", 304: None, 305: ""}
    odd[306] = f"é {text(500)} {passage} {text(500)}"
    docs = {**clean, **toxic, **odd}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None if t is None else len(t)) for i, t in docs.items()]
    clashing = {c: F.lit("own") for c in ("rank", "taken", "position", "size", "spans", "score", "kept", "base")}
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(clashing).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in [*clean, *toxic]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    seen, now = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, scratch)
        now.write.parquet(f"{scratch}/{name}")
        now = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = {r.doc_id: r for r in now.collect()}
    assert set(seen["toxicity"]) == set(docs) - set(toxic)
    assert set(seen["near-duplicates"]) == set(docs) - set(toxic) - {300, 301, 305}
    assert set(seen["benchmark decontamination"]) == set(seen["near-duplicates"]) - {302}
    clean = seen["benchmark decontamination"][306].text
    assert passage not in clean and clean == odd[306].replace(f" {passage} ", "   ")
    masked = seen["personal data"]
    assert set(masked) == set(seen["benchmark decontamination"])
    assert "kim" not in masked[303].text and all(masked[i].text == docs[i] for i in masked if i not in (303, 306))
    assert all(r["rank"] == r["size"] == r["kept"] == "own" for r in seen["source mix"].values())
    assert set(seen["source mix"]) <= set(masked) and len(seen["source mix"]) > 150
    whole = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in whole.collect()} == set(seen["source mix"])
