"""Languages that share much of their spelling are told apart on held-out texts."""

from __future__ import annotations

import random

from linkstats.llm import language_id

COMMON = "de que se a o como para casa mesa grande tempo porta nada todo contra entre sobre importante".split()
OWN = {
    "es": "el los las una con por muy pero también hombre mujer ciudad nación corazón hacer noche bueno tiempo puerta ella".split(),
    "pt": "os as uma com por muito mas também homem mulher cidade nação coração fazer noite bom não então ela isso".split(),
}


def test_spanish_and_portuguese(spark):
    # Made-up word sequences; a third of the words is spelt alike in both languages or nearly so.
    rng = random.Random(8)
    truth = {i: rng.choice(sorted(OWN)) for i in range(400)}
    rows = [(i, " ".join(rng.choice(COMMON if rng.random() < 1 / 3 else OWN[lang]) for _ in range(20)), lang) for i, lang in truth.items()]
    found = language_id.predicted_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")).where("held_out").collect()
    assert len(found) > 40 and sum(row.lang_pred == truth[row.doc_id] for row in found) >= 0.95 * len(found)
