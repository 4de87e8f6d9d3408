"""Company enrichment: attributes fetched once per employer key, with retries.

Two sources of answers:

* recorded answers (a table of ``key, attempt, status, payload``), turned into
  attributes with a join: attempts are taken in order and the first success
  wins, so later attempts are never consulted;
* a live service, called through ``mapInPandas`` once per distinct key with
  bounded retries and linear back-off. Every call is noted in a shared folder
  before it is made, and its answer after, so that a repeated task asks
  nothing twice. The answers are stored before use.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.session import cut_lineage, scratch_path

ATTRIBUTES = T.StructType([
    T.StructField("industry", T.StringType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("headcount", T.StringType()),
])
ATTRIBUTE_NAMES = ATTRIBUTES.fieldNames()
# A call to the service: key and attempt number to status and JSON payload.
Fetch = Callable[[str, int], tuple[int, str | None]]


def first_success(responses: DataFrame, key: str = "company_ein", attempts: int | None = None) -> DataFrame:
    """Per key: the lowest-numbered successful attempt (status 200) and its parsed payload fields.

    With ``attempts``, later attempts are not consulted.
    """
    ok = responses.filter(F.col("status") == 200)
    if attempts is not None:
        ok = ok.filter(F.col("attempt").between(1, attempts))
    best = ok.groupBy(key).agg(F.min(F.struct("attempt", "payload")).alias("_b"))
    parsed = F.from_json(F.col("_b.payload"), ATTRIBUTES)
    return best.select(key, F.col("_b.attempt").alias("_attempt"), parsed.alias("_p")).select(
        key, "_attempt", *[F.col("_p").getField(c).alias(c) for c in ATTRIBUTE_NAMES])


def enrich_keys(keys: DataFrame, responses: DataFrame, key: str = "company_ein", attempts: int = 3) -> DataFrame:
    """One row per distinct key with its attributes and the number of attempts made."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    found = first_success(responses, key, attempts)
    out = distinct.join(found, key, "left")
    return out.select(key, *ATTRIBUTE_NAMES,
                      F.coalesce(F.col("_attempt"), F.lit(attempts)).cast("int").alias("attempts_made"))


def attach_attributes(df: DataFrame, attributes: DataFrame, key: str = "company_ein") -> DataFrame:
    """Left-join the attributes; rows with a NULL or unknown key get NULL attributes."""
    return df.join(attributes.select(key, *ATTRIBUTE_NAMES), key, "left")


class CallNotes:
    """Notes of the calls made to a service, as small files in the shared folder ``root``.

    A call is noted before it is made. A repeated task finds the answer, or
    counts the call as failed if the answer was lost with its first run.
    """

    def __init__(self, root: str):
        self.root = re.sub("^file:/(?!/)", "file:///", root.rstrip("/"))

    def _open(self, name: str):
        files, folder = (fs.FileSystem.from_uri(self.root) if "://" in self.root else (fs.LocalFileSystem(), self.root))
        return files, f"{folder}/{name}"

    def _write(self, name: str, text: str) -> None:
        files, path = self._open(name)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        with files.open_output_stream(path) as out:
            out.write(text.encode())

    def _read(self, name: str) -> str | None:
        files, path = self._open(name)
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with files.open_input_stream(path) as stored:
            return stored.read().decode()

    def ask(self, fetch: Fetch, key: str, attempt: int) -> dict | None:
        """The attributes that attempt number ``attempt`` gives for ``key``, or None if it failed."""
        digest = hashlib.sha256(key.encode()).hexdigest()
        name = f"{digest[:2]}/{digest[2:]}-{attempt}"
        answer = self._read(f"{name}.answer")
        if answer is None and self._read(f"{name}.asked") is None:
            self._write(f"{name}.asked", "")
            answer = json.dumps(attributes_of(fetch, key, attempt))
            self._write(f"{name}.answer", answer)
        return json.loads(answer) if answer else None


def attributes_of(fetch: Fetch, key: str, attempt: int) -> dict | None:
    """One call. An exception, such as a timeout, and an answer that cannot be read count as failed."""
    try:
        status, payload = fetch(key, attempt)
        data = json.loads(payload) if status == 200 and payload else {}
        return {c: None if data.get(c) is None else str(data[c]) for c in ATTRIBUTE_NAMES} if status == 200 else None
    except Exception:  # whatever the client raises, the next attempt may succeed
        return None


def fetch_with_retries(fetch: Fetch, attempts: int = 3, backoff: float = 0.5, sleep: Callable[[float], None] = time.sleep,
                       notes: CallNotes | None = None):
    """Wrap ``fetch(key, attempt) -> (status, payload_json)`` into a per-batch pandas function.

    Each key is tried up to ``attempts`` times, sleeping ``backoff * attempt``
    seconds between attempts (not after the last). Failures leave NULL
    attributes. Without ``notes``, a lost executor can repeat calls.
    """
    ask = notes.ask if notes else attributes_of

    def run(batches):
        for pdf in batches:
            rows = []
            for key in pdf.iloc[:, 0].tolist():
                for attempt in range(1, attempts + 1):
                    record = ask(fetch, key, attempt)
                    if record is not None or attempt == attempts:
                        break
                    sleep(backoff * attempt)
                rows.append({"key": key, **(record or dict.fromkeys(ATTRIBUTE_NAMES)), "attempts_made": attempt})
            yield pd.DataFrame(rows, columns=["key", *ATTRIBUTE_NAMES, "attempts_made"])
    return run


def enrich_with_service(keys: DataFrame, fetch: Fetch, key: str = "company_ein", attempts: int = 3,
                        backoff: float = 0.5, parallelism: int = 8, sleep=time.sleep, notes: str | None = None) -> DataFrame:
    """Call a live service once per distinct non-NULL key; ``parallelism`` bounds concurrent callers.

    ``notes`` is a shared folder for :class:`CallNotes`, by default a new one. Naming the
    folder of an interrupted run takes over the answers it already has.
    """
    distinct = keys.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    schema = T.StructType([T.StructField("key", T.StringType()), *ATTRIBUTES.fields,
                           T.StructField("attempts_made", T.IntegerType())])
    log = CallNotes(notes or scratch_path(keys.sparkSession, "service-calls"))
    in_order = distinct.repartition(parallelism, "key").sortWithinPartitions("key")  # a service finds neighbours fastest
    answers = in_order.mapInPandas(fetch_with_retries(fetch, attempts, backoff, sleep, log), schema)
    return cut_lineage(answers.withColumnRenamed("key", key))
