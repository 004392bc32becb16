"""Training data preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Operators select their input columns by name (`doc_id`, `text`, `vec_id`, `embedding` and so on) and ignore the rest,
so extra columns never collide with output columns. IDs are integers; rows with a null ID are dropped. Empty input
produces an empty result with the usual schema. Each operator documents how it handles other edge cases.
"""
