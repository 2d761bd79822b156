"""Text corpus preprocessing for language model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (long) and ``text`` (string) and
returns one row per input row: the input columns followed by its result columns. All operators follow these rules:

- Null text is treated as an empty string.
- A null ``doc_id`` is valid, but ranks after every non-null id when one document must be selected.
- Duplicate rows are preserved. Rows with the same id but different text are distinct documents.
- A result column overwrites an input column of the same name. No other name collisions are possible.
- Empty input produces an empty result with the same columns.
"""

from kerbstone.operators.execution import register_module_by_value

register_module_by_value(__name__)
