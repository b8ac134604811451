"""Small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

# The operators' internal and output column names, which may also appear in input tables.
COLLIDING_COLUMNS = """chunks component_id copies count digest draw group host id key kept length mask n_words part path
    position queue rank recipe row score shard size speakers start target terms weight""".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(spark, rows, **columns):
    """Build a multi-partition DataFrame with the given columns, plus extra columns to expose name collisions."""
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("clash") for name in COLLIDING_COLUMNS})
    )


def documents(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def generate_words(seed, length):
    """Generate a list of random words. Different seeds are very unlikely to share multi-word shingles."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(length)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
