"""The stages of a corpus one after another, on invented documents whose fate is known."""

import numpy as np

from relkit.llm import decontamination, mixing, quality, sharding, simhash


def test_clean_documents_stay_and_the_others_go(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000)]

    def text():
        return " ".join(rng.choice(words, 80))

    clean = [(i, text(), "ab"[i % 2]) for i in range(60)]
    passage = " ".join(rng.choice(words, 15))
    junk = [(100, "spam " * 100, "a"), (101, "too short", "b"), (102, None, "a"), (103, "", None)]
    copies = [(200 + i, clean[i][1], "a") for i in range(10)] + [(300, clean[0][1] + " end", "b")]
    leaked = [(400, f"{clean[5][1][::-1]} {passage} {text()}", "a")]
    docs = spark.createDataFrame(clean + junk + copies + leaked, "doc_id bigint, text string, source string")
    kept = quality.keep_good(docs)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in clean + copies + leaked}
    kept = simhash.keep_one_of_each_group(kept)
    left = {r.doc_id for r in kept.collect()}
    assert {r[0] for r in clean + leaked} <= left <= {r[0] for r in clean + leaked} | {300}
    cut = decontamination.remove_passages(kept, spark.createDataFrame([("x", passage)], "item_id string, text string"))
    assert cut.where("doc_id != 400").exceptAll(kept.where("doc_id != 400")).count() == 0
    assert passage not in cut.where("doc_id = 400").first().text
    mixed = mixing.mix_sources(cut)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= left
    shards = sharding.write_shards(mixed)
    assert shards.drop("shard", "slot").exceptAll(mixed).count() == 0 and shards.count() == mixed.count()
