"""Operators that prepare text for training language models.

All operators follow these conventions; see each docstring for operator-specific behavior.

* An operator reads only the columns named in its arguments and defines its own output schema,
  so other columns are ignored regardless of their names.
* IDs are integers. Null text is treated as an empty string. Empty input produces empty output.
* Documents are processed whole. Each must fit in a task's memory, but groups of documents need not.
* Reused data is saved under ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
