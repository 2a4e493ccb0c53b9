"""Turn a text corpus into training data: filter, deduplicate, score, tokenise and shuffle it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* Null text is treated as empty, and input text is never truncated.
* A null ``doc_id`` is preserved, and each duplicate input row produces its own output row.
* Empty input produces an empty result with the normal output schema.
* Other columns are never read. If passed through, they are overwritten by output columns of the
  same name.

Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

from roomtide import sources
from roomtide.operators.groups import register_module_by_value

register_module_by_value(__name__)
# Classes are pickled with all their methods, so also register the storage helpers they call.
register_module_by_value(sources.__name__)
