"""A log of commits that several runs can append to at once.

Entry ``n`` is the file ``<log>/<n>``, which can be created only once.  A run
reads the log, writes its data under a name of its own, and then tries to create the next entry
with that name in it.  If another run was first, nothing was committed: the run looks at what
is new in the log and decides again.  Readers see only what the log names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickerlake.plans.sinks import _fs_path, create_once


def entries(spark: SparkSession, log: str) -> dict[int, str]:
    """The text of every entry by its number, in order."""
    fs, folder = _fs_path(spark, log)
    if not fs.exists(folder):
        return {}
    numbers = sorted(int(s.getPath().getName()) for s in fs.listStatus(folder)
                     if s.getPath().getName().isdigit())
    texts = {}
    for n in numbers:
        stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(folder, str(n)))
        texts[n] = bytes(stream.readAllBytes()).decode()
        stream.close()
    return texts


def append(spark: SparkSession, log: str, known: dict[int, str], text: str) -> bool:
    """Add an entry behind the ``known`` ones; False when another run has added one since."""
    return create_once(spark, f"{log}/{max(known, default=0) + 1}", text)
