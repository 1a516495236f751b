"""Helpers for building small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random

from chronolake.llm.corpus import SCHEMAS
from tests.support import make_df

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = "count digest ids kept lane length limit offset perplexity score shard size slot spans start".split()


def documents(spark, texts, lang="en"):
    """Build a documents DataFrame from texts or ``(doc_id, text)`` pairs, with extra columns to catch name collisions."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    records = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    extra_columns = (
        f"'unrelated' as `{name}`" for name in [*CLASHING_NAMES, "dotted.name"]
    )
    return make_df(spark, records, SCHEMAS["documents"]).selectExpr("*", *extra_columns)


def labels(spark, **labels_by_column):
    """Build a labels DataFrame from ``{doc_id: label}`` mappings passed as ``quality`` or ``toxic``."""
    records = [
        {"doc_id": doc_id, column: label}
        for column, by_id in labels_by_column.items()
        for doc_id, label in by_id.items()
    ]
    return make_df(spark, records, SCHEMAS["labels"])


def words(seed, count, variety=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(variety)}" for _ in range(count)]


def edited(original_words, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    rng = random.Random(seed)
    edited_words = list(original_words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(edited_words)


def prose(seed, sentences=12):
    """Generate random sentences from a small fixed grammar."""
    rng = random.Random(seed)
    grammar = [
        "The A One Every".split(),
        "old young quiet tall careful cheerful tired patient".split(),
        "baker sailor teacher farmer painter doctor driver singer".split(),
        "opens paints carries finds mends sells cleans counts".split(),
        "the a some her".split(),
        "boat. basket. window. letter. garden. ladder. wagon. lantern.".split(),
    ]
    return " ".join(
        rng.choice(choices) for _ in range(sentences) for choices in grammar
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
