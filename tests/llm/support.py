"""Test corpus builders and reference implementations."""

import random

from tests.support import find_component

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "the and ing th er on an re tion ly wh sh".split(),
    "de": "der und sch ein keit ung ich ü zu ge ver ß".split(),
    "ru": "на ко ст ов пр ен ть ло ра ни че я".split(),
}


def generate_text(seed, num_words=60, lang="en"):
    """Generate deterministic synthetic text from the syllables of ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for node in sorted(nodes):
        if node not in component_ids:
            component_ids |= dict.fromkeys(find_component(node, edges), node)
    return component_ids


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
