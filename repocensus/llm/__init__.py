"""Text corpus preparation for language model training: cleaning, deduplication, mixing and packing.

Operators take DataFrames; ``queries`` applies them to the tables in a data directory. All follow three rules:

- An operator reads only the columns it names, so extra columns can't cause name collisions.
- Rows with a null id can't be referenced and are dropped.
- Empty input produces an empty result with the usual schema.
"""
