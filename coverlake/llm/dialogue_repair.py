"""Repairs conversations to an optional system turn followed by user and assistant turns in alternation.

Turns can be kept, given another role, deleted or inserted. The cheapest edits
come from costs computed backward over the turns: what the rest of the
conversation costs for each role that may have come before. Only the costs at
every square-root-th turn are stored; the walk forward computes those between
again, stretch by stretch, and follows edits that stay on the least cost.

Turns are sorted over all tasks and packed into chunks. Most conversations lie
in one chunk and are repaired there. For one that spans chunks, each chunk is
summed up as its cost between any two states, so that its end costs and its
first state follow from one short row per chunk. No task holds a long
conversation.
"""

from __future__ import annotations

import hashlib
from math import inf, isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.tables import SPACES
from coverlake.session import cut_lineage, scratch_path

CHUNK_TURNS = 1 << 13
CHUNK_CHARS = 1 << 22
# States: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
DELETE, INSERT, RENAME, UNFINISHED = 3, 2, 2, 1
AT_END = (0, 2 * INSERT, INSERT, 0)
# What a turn allows, by its code: a role's initial (upper case: the text is unfinished), or only deletion.
ONLY_DELETE = "x"
LEGAL = ("su", "ua", "au")
NEVER = 1 << 40

PACKED = "conv_id bigint, part int, number int, whole boolean, turns array<bigint>, roles array<string>, texts array<string>"
CODED = ("conv_id bigint, part int, number int, codes string, blank bigint, duplicate bigint, truncated bigint, "
         "between array<bigint>")
REPAIRED = ("conv_id bigint, part int, number int, whole boolean, edits string, cost bigint, blank bigint, duplicate bigint, "
            "truncated bigint, illegal bigint, first_initial string, last_initial string, first_turn bigint, last_turn bigint, "
            "distinct_turns bigint, roles array<string>, texts array<string>")
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


def turn_codes(roles: list[str], texts: list[str], seen: set) -> tuple[str, dict[str, int]]:
    """One letter for each turn, and how many are blank, duplicate or truncated. ``seen`` gathers the turns met so far."""
    codes, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts, strict=True):
        body = text.rstrip(SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in KEPT else "o"
        codes.append(ONLY_DELETE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    return "".join(codes), faults


def costs_before(code: str, after: tuple) -> tuple:
    """The least cost from before a turn on, by state, given the costs ``after`` it."""
    costs = [DELETE + c for c in after]
    if code != ONLY_DELETE:
        extra, keeps = UNFINISHED * code.isupper(), KEPT.get(code.lower(), {})
        for state in range(4):
            costs[state] = min(costs[state], RENAME + extra + after[NEXT[state]],
                               extra + after[keeps[state]] if state in keeps else inf)
    for _ in range(3):  # inserted turns can follow one another
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def chunk_costs(codes: str, end: tuple) -> tuple:
    for code in reversed(codes):
        end = costs_before(code, end)
    return end


def tight_edits(codes: str, end: tuple = AT_END, state: int = START, last: bool = True) -> tuple[str, int]:
    """The least edits in ASCII order among the cheapest, and the state they lead to.

    ``K`` keeps a turn, ``R`` gives it the role due, ``D`` deletes it and ``I``
    inserts one before it. ``end`` holds the costs after the last turn.
    """
    step = isqrt(len(codes)) + 1
    stored, costs = {len(codes): end}, end
    for i in range(len(codes) - 1, -1, -1):
        costs = costs_before(codes[i], costs)
        if i % step == 0:
            stored[i] = costs
    edits = []
    for begin in range(0, len(codes), step):
        stop = min(begin + step, len(codes))
        block = [stored[stop]]
        for i in range(stop - 1, begin - 1, -1):
            block.append(costs_before(codes[i], block[-1]))
        block.reverse()
        for i in range(begin, stop):
            before, after, code = block[i - begin], block[i - begin + 1], codes[i]
            extra = UNFINISHED * code.isupper()
            while True:
                if before[state] == DELETE + after[state]:
                    edits.append("D")
                    break
                if before[state] == INSERT + before[NEXT[state]]:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                kept = KEPT.get(code.lower(), {}).get(state)
                if kept is not None and before[state] == extra + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = NEXT[state]
                break
    while last and state in (SYSTEM, USER):
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def apply_edits(roles: list[str], texts: list[str], edits: str, state: int = START) -> tuple[list[str], list[str]]:
    """Roles and texts after ``edits``."""
    out, at = ([], []), 0
    for edit in edits:
        if edit != "D":
            role = roles[at] if edit == "K" else ROLE_OF[NEXT[state]]
            state = KEPT[role[:1]][state]
            out[0].append(role)
            out[1].append("" if edit == "I" else texts[at])
        at += edit != "I"
    return out


def _packed(chunk_turns: int):
    """Task: sorted turns to chunks. A chunk is ``whole`` if it surely holds its entire conversation."""

    def table(rows):
        return pd.DataFrame(rows, columns=["conv_id", "part", "number", "whole", "turns", "roles", "texts"]).astype({"conv_id": "Int64"})

    def run(frames):
        from pyspark import TaskContext

        part, rows, turns, number = TaskContext.get().partitionId(), [], [], 0
        key, opened, size, held = None, False, 0, 0
        for frame in frames:
            for conv, turn, role, text in zip(*(frame[c].tolist() for c in ("conv_id", "turn", "role", "text")), strict=True):
                conv = None if pd.isna(conv) else int(conv)
                if turns and (conv != key or len(turns) >= chunk_turns or size >= CHUNK_CHARS):
                    rows.append((key, part, number, opened and conv != key, *map(list, zip(*turns, strict=True))))
                    number, turns, size, opened = number + 1, [], 0, conv != key
                    if held >= CHUNK_CHARS:
                        yield table(rows)
                        rows, held = [], 0
                key = conv
                turns.append((None if pd.isna(turn) else int(turn), role, text))
                size += len(text)
                held += len(text) + 50
        if turns:
            rows.append((key, part, number, False, *map(list, zip(*turns, strict=True))))
            yield table(rows)

    return run


def edits_cost(codes: str, edits: str) -> int:
    at, cost = 0, 0
    for edit in edits:
        cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
        cost += UNFINISHED * (edit in "KR" and codes[at].isupper())
        at += edit != "I"
    return cost


def _summed_up(frames):
    """Task: chunks of conversations that may span several, to their codes and their costs between any two states."""
    for frame in frames:
        rows = []
        for r in frame.itertuples(index=False):
            known = {(r.roles[at], r.texts[at]) for at in (r.met if r.met is not None else [])}
            codes, faults = turn_codes(r.roles, r.texts, known)
            between = [chunk_costs(codes, tuple(0 if s == end else NEVER for s in range(4))) for end in range(4)]
            rows.append((r.conv_id, r.part, r.number, codes, *faults.values(), [c for costs in between for c in costs]))
        yield pd.DataFrame(rows, columns=["conv_id", "part", "number", "codes", "blank", "duplicate", "truncated", "between"])


def _end_costs(chunks: pd.DataFrame) -> pd.DataFrame:
    """The costs after each chunk of one conversation, from one short row per chunk."""
    chunks = chunks.sort_values(["part", "number"])
    after, ends = AT_END, []
    for between in reversed(chunks["between"].tolist()):
        ends.append(list(after))
        after = tuple(min(between[4 * end + state] + after[end] for end in range(4)) for state in range(4))
    last = [False] * (len(chunks) - 1) + [True]
    return chunks[["part", "number"]].assign(end_costs=ends[::-1], last=last)


def _exits(frames):
    """Task: for each chunk, the state after it by the state before it."""
    for frame in frames:
        exits = [[tight_edits(c, tuple(e), state, False)[1] for state in range(4)] for c, e in zip(frame["codes"], frame["end_costs"], strict=True)]
        yield frame.assign(exits=exits)


def _first_states(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state before each chunk of one conversation, from one short row per chunk."""
    chunks = chunks.sort_values(["part", "number"])
    states = [START]
    for exits in chunks["exits"]:
        states.append(int(exits[states[-1]]))
    return chunks[["part", "number"]].assign(state=states[:-1])


def _repaired(frames):
    """Task: chunks, with what is known of the rest of their conversation, to repaired chunks."""
    for frame in frames:
        rows = []
        for r in frame.itertuples(index=False):
            roles, texts = list(r.roles), list(r.texts)
            if r.whole:
                codes, faults = turn_codes(roles, texts, set())
                end, state, last = AT_END, START, True
            else:
                codes, faults = r.codes, {"blank": r.blank, "duplicate": r.duplicate, "truncated": r.truncated}
                end, state, last = tuple(r.end_costs), int(r.state), r.last
            edits, _ = tight_edits(codes, end, state, last)
            initials = [x[:1] for x in roles]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            known = [int(t) for t in r.turns if t is not None and t == t]
            rows.append((r.conv_id, r.part, r.number, r.whole, edits, edits_cost(codes, edits), *faults.values(), illegal,
                         initials[0], initials[-1], min(known, default=None), max(known, default=None), len(set(known)),
                         *apply_edits(roles, texts, edits, state)))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in REPAIRED.split(", ")])
        yield out.astype({"first_turn": "Int64", "last_turn": "Int64"})


def repair(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ordered by ``turn``.

    Returns chunks of conversations, in the order of ``part`` and ``number``: the
    ``edits`` (see :func:`tight_edits`), the ``roles`` and ``texts`` after them, and
    counts of what was wrong. ``whole`` chunks surely hold an entire conversation.
    No chunk has more than ``chunk_turns`` turns.

    A NULL turn number comes first, and turns with one number are ordered by
    role and text. NULL roles and texts count as empty, a NULL ``conv_id`` is a
    conversation of its own, and other columns are ignored. An empty table gives
    an empty result.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The number parts the copies of one turn, should there be very many.
    ordered = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", "turn", "role", F.substring("text", 1, 50), "copy")
    path = scratch_path(spark, "conversations")
    ordered.drop("copy").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(_packed(chunk_turns), PACKED).write.parquet(path)
    chunks = spark.read.schema(PACKED).parquet(path)
    spanning, place = chunks.filter("not whole"), ["part", "number"]

    # Turns that an earlier chunk of their conversation has too: one row per chunk and distinct turn is compared.
    each = spanning.select("conv_id", *place, F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn"))
    each = each.groupBy("conv_id", *place, F.xxhash64("turn.roles", "turn.texts").alias("key"),
                        F.xxhash64("turn.texts", "turn.roles").alias("other_key")).agg(F.min("at").alias("at"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "key", "other_key").orderBy(*place)) > 1
    met = each.withColumn("again", earlier).filter("again").groupBy(*place).agg(F.collect_list("at").alias("met"))
    coded = cut_lineage(spanning.join(met, place, "left").select("conv_id", *place, "roles", "texts", "met").mapInPandas(_summed_up, CODED))
    ends = coded.select("conv_id", *place, "between").groupBy("conv_id").applyInPandas(
        _end_costs, "part int, number int, end_costs array<bigint>, last boolean")
    known = coded.drop("between").join(ends, place)
    walked = cut_lineage(known.mapInPandas(_exits, known.schema.simpleString()[7:-1].replace(":", " ") + ", exits array<int>"))
    states = walked.select("conv_id", *place, "exits").groupBy("conv_id").applyInPandas(_first_states, "part int, number int, state int")
    context = walked.drop("conv_id", "exits").join(states, place)
    return chunks.filter("whole").mapInPandas(_repaired, REPAIRED).unionByName(
        spanning.join(context, place).mapInPandas(_repaired, REPAIRED))


def _reports(frames):
    """Task: chunks in order to one row per conversation, with digests taken chunk by chunk."""
    key, row, digest, lines = None, None, None, 0

    def done():
        gaps = 0 if row["first"] is None else row["last"] - row["first"] + 1 - row["distinct"]
        return (key, gaps, row["blank"], row["duplicate"], row["truncated"], row["illegal"], row["cost"], "".join(row["edits"]), digest.hexdigest())

    for frame in frames:
        out = []
        for r in frame.itertuples(index=False):
            conv = None if pd.isna(r.conv_id) else int(r.conv_id)
            if row is None or conv != key:
                if row is not None:
                    out.append(done())
                key, digest, lines = conv, hashlib.sha256(), 0
                row = {"first": None, "last": None, "distinct": 0, "initial": None, "edits": [], "blank": 0, "duplicate": 0, "truncated": 0,
                       "illegal": 0, "cost": 0}
            for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
                row[name] += getattr(r, name)
            row["illegal"] += row["initial"] is not None and row["initial"] + r.first_initial not in LEGAL
            row["initial"] = r.last_initial
            row["edits"].append(r.edits)
            if not pd.isna(r.first_turn):
                row["distinct"] += r.distinct_turns - (row["last"] == r.first_turn)
                row["first"] = int(r.first_turn) if row["first"] is None else row["first"]
                row["last"] = int(r.last_turn)
            if len(r.roles):
                text = "\n".join(f"{role}:{text}" for role, text in zip(r.roles, r.texts, strict=True))
                digest.update(("\n" + text if lines else text).encode())
                lines += 1
        yield pd.DataFrame(out, columns=[c.split()[0] for c in REPORT.split(", ")]).astype({"conv_id": "Int64"})
    if row is not None:
        yield pd.DataFrame([done()], columns=[c.split()[0] for c in REPORT.split(", ")]).astype({"conv_id": "Int64"})


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: faults, cost, all edits and a digest of the repaired ``role:text`` lines.

    Whole conversations stay where they are. Chunks of the others pass through
    one task in order, one at a time, because a digest can only be taken so.
    """
    spanning = repaired.filter("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return repaired.filter("whole").mapInPandas(_reports, REPORT).unionByName(spanning.mapInPandas(_reports, REPORT))
