"""Repairing the structure of conversations by their cheapest edits.

A sound conversation is empty, or reads: perhaps a system turn, then user and assistant in
turn. Its turns pass an edit lattice, whose nodes are (turns read, role reached). A turn may
be kept (K, free), given another role (R, 3) or deleted (D, 4); an empty turn may be inserted
(I, 3). Blank and repeated turns must go, and a truncated turn that stays costs 3 more. A
bidirectional Dijkstra search finds the cheapest way through. Where ways cost the same, that
with the least string of edit letters wins.

Rows are sorted across all tasks, so that a conversation of any length is dealt over many of
them, and cut into pieces. A piece that does not hold its whole conversation is searched once
per role at its ends. The best ways through such pieces are then joined from costs alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.staging import staged
from courtline.session import ship_package

PIECE_TURNS = 256
NEW_ROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3

START, SYSTEM, USER, ASSISTANT, END = range(5)
_NEXT = (USER, USER, ASSISTANT, USER)  # the role that may follow, besides a first system turn
_CLOSING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
_NAMES = {USER: "user", ASSISTANT: "assistant"}

_TURN = "struct<turn:bigint,role:string,text:string,fault:string>"
_ROUTE = "struct<entry:int,leave:int,cost:bigint,audit:string>"
SCRIPT = "conv_id bigint, place bigint, step int, edit string, turn bigint, old_role string, fault string, role string, text string"


def reached(state: int, edit: str, role: str) -> int | None:
    """The role reached from ``state`` by an edit of a turn with ``role``; None if it can't be kept."""
    if edit == "D":
        return state
    if edit == "K" and role[:1] == "s":
        return SYSTEM if state == START else None
    if edit == "K" and role[:1] != _NAMES[_NEXT[state]][0]:
        return None
    return _NEXT[state]


def cheapest_edits(turns: list[tuple[str, str | None]], entry: int = START, ends: dict | None = None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of turns given as (role, fault).

    Starts at role ``entry``. ``ends`` maps the roles to stop at to the cost and letters of
    what follows; by default the conversation ends here. None if no end can be reached.
    """
    n = len(turns)
    ends = ends or _CLOSING
    ahead, back = [(0, 0, "", entry)], [(0, 0, "", END)]
    passed: tuple[dict, dict] = {}, {}
    best: tuple[int, str] | None = None

    def steps(i: int, state: int) -> Iterator[tuple[int, str, int, int]]:
        if i >= n:
            if i == n and state in ends:
                yield *ends[state], n + 1, END
            return
        role, fault = turns[i]
        yield DELETE, "D", i + 1, state
        yield INSERT, "I", i, _NEXT[state]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault else 0
            kept = reached(state, "K", role)
            if kept is not None:
                yield more, "K", i + 1, kept
            yield NEW_ROLE + more, "R", i + 1, _NEXT[state]

    def steps_to(i: int, state: int) -> Iterator[tuple[int, str, int, int]]:
        for j in range(max(0, i - 1), min(i, n) + 1):
            for before in range(END):
                for cost, edit, *there in steps(j, before):
                    if there == [i, state]:
                        yield cost, edit, j, before

    # Free edits read a turn. So among equal costs, nodes further on their way come last,
    # and every way to a node is known when its least one leaves the heap.
    while ahead and back and (best is None or ahead[0][0] + back[0][0] <= best[0]):
        forward = ahead[0][0] <= back[0][0]
        heap, own, other = (ahead, *passed) if forward else (back, *passed[::-1])
        cost, read, audit, state = heapq.heappop(heap)
        i = read if forward else n + 1 - read
        if (i, state) in own:
            continue
        own[i, state] = cost, audit
        for more, edit, j, there in (steps if forward else steps_to)(i, state):
            if (j, there) in other:
                rest, letters = other[j, there]
                whole = audit + edit + letters if forward else letters + edit + audit
                best = min(best or (cost + more + rest, whole), (cost + more + rest, whole))
            if (j, there) not in own:
                heapq.heappush(heap, (cost + more, j if forward else n + 1 - j, audit + edit if forward else edit + audit, there))
    return best


def _routes(turns: list[dict], begins: bool, ends: bool) -> list[dict]:
    """The cheapest way through a piece for each role before it and after it, as far as these are open."""
    plain = [(t["role"], t["fault"]) for t in turns]
    found = []
    for entry in (START,) if begins else range(END):
        for leave in (END,) if ends else range(END):
            way = cheapest_edits(plain, entry, None if ends else {leave: (0, "")})
            if way:
                found.append({"entry": entry, "leave": leave, "cost": way[0], "audit": way[1]})
    return found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of at most ``PIECE_TURNS`` turns of one conversation, with their routes."""
    schema = pa.schema([
        ("conv_id", pa.int64()),
        ("turns", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]))),
        ("routes", pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
    ])
    held: list[dict] = []
    current = last = None
    begins = False  # the first conversation of a task may have begun in the one before

    def piece(ends: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": current, "turns": held, "routes": _routes(held, begins, ends)}], schema)

    for batch in batches:
        for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and conv != current:
                yield piece(ends=True)
                held, begins, last = [], True, None
            elif len(held) == PIECE_TURNS:
                yield piece(ends=False)
                held, begins = [], False
            current = conv
            if fault is None or fault == "truncated":
                fault = "duplicate" if last == (turn, role, text) else fault
            last = turn, role, text
            held.append({"turn": turn, "role": role, "text": text, "fault": fault})
    if held:
        yield piece(ends=False)


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's last piece backwards: the best route for each role before the piece."""
    current = None
    for batch in batches:
        places, picks = [], []
        for conv, place, routes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv != current:
                current, after = conv, {END: 0} | {state: cost for state, (cost, _) in _CLOSING.items()}
            best: dict = {}
            for r in routes:
                if r["leave"] in after:
                    way = r["cost"] + after[r["leave"]], r["audit"], r["leave"]
                    best[r["entry"]] = min(best.get(r["entry"], way), way)
            places.append(place)
            picks.append([{"entry": e, "leave": leave, "cost": cost, "audit": audit} for e, (cost, audit, leave) in best.items()])
            after = {entry: way[0] for entry, way in best.items()}
        kind = pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(picks, kind)], ["conv_id", "place", "routes"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's first piece on: the route that the best way takes."""
    current, state = None, START
    for batch in batches:
        out = []
        for conv, place, routes, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv != current:
                current, state = conv, START
            route = next(r for r in routes if r["entry"] == state)
            closing = _CLOSING[route["leave"]][1] if last and route["leave"] != END else ""
            out.append({"place": place, "entry": state, "audit": route["audit"] + closing})
            state = route["leave"]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("place", pa.int64()), ("entry", pa.int32()), ("audit", pa.string())]))


def _script(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit of each piece."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    names = [c.split()[0] for c in SCRIPT.split(", ")]
    for batch in batches:
        for conv, place, turns, state, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows, left = [], iter(turns)
            for step, edit in enumerate(audit):
                old = next(left) if edit != "I" else {"turn": None, "role": None, "text": "", "fault": None}
                state = reached(state, edit, old["role"])
                role = None if edit == "D" else old["role"] if edit == "K" else _NAMES[state]
                rows.append((conv, place, step, edit, old["turn"], old["role"], old["fault"], role, None if edit == "D" else old["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def repair_script(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row each, ordered by place and step.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored. A
    conversation is read by turn (nulls first), then role and text. Null roles and texts
    count as empty, and rows without a conv_id as one conversation. Returns edit (K, R, D or
    I), the turn's old role and its fault (blank, duplicate or truncated), and the role and
    text that it has from now on, which are null where it is deleted. An inserted turn has
    no old role.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("_key", F.md5("text"))
    order = F.struct(F.isnotnull("turn").alias("known"), "turn")
    firsts = rows.groupBy("conv_id", "role", "_key").agg(F.min(order).alias("_first"), F.max(order).alias("_last")).where("_first < _last")
    firsts = firsts.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("_key").alias("_text"), "_first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("_key") == F.col("_text"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(order > F.col("_first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    judged = rows.join(firsts, same, "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    spread = judged.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    pieces = spread.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _pieces, f"conv_id bigint, turns array<{_TURN}>, routes array<{_ROUTE}>"
    )
    pieces = staged(pieces.withColumn("place", F.monotonically_increasing_id()), "conversation-pieces")
    whole = (F.size("routes") == 1) & (F.col("routes")[0]["leave"] == END) & (F.col("routes")[0]["entry"] == START)
    picks = pieces.where(~whole).select("conv_id", "place", "routes").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
    picks = picks.mapInArrow(_exits, f"conv_id bigint, place bigint, routes array<{_ROUTE}>")
    last = F.col("place") == F.max("place").over(Window.partitionBy("conv_id"))
    picks = picks.withColumn("last", last).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    ways = picks.mapInArrow(_walk, "place bigint, entry int, audit string")
    parts = pieces.where(~whole).join(ways, "place").select("conv_id", "place", "turns", "entry", "audit")
    single = pieces.where(whole).select("conv_id", "place", "turns", "routes.entry", "routes.audit")
    single = single.select("conv_id", "place", "turns", F.col("entry")[0].alias("entry"), F.col("audit")[0].alias("audit"))
    return parts.unionByName(single).mapInArrow(_script, SCRIPT)


def repair_summary(script: DataFrame) -> DataFrame:
    """Per conversation of a repair script: its faults, the cost and letters of its edits, and a digest.

    ``illegal`` counts neighbouring old turns other than system-user, user-assistant and
    assistant-user. ``repaired_sha256`` is the SHA-256 of the repaired ``role:text`` lines.
    Such a digest reads a conversation in order, so one task streams it, a batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            done = []
            for conv, edit, old, fault, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state:
                        done.append(state)
                    current, before, digest = conv, None, None
                    state = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0) | {"conv_id": conv, "audit": []}
                if fault:
                    state[fault] += 1
                if edit != "I":
                    state["illegal"] += before is not None and before[:1] + old[:1] not in ("su", "ua", "au")
                    before = old
                state["cost"] += {"K": 0, "R": NEW_ROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (edit in "KR" and fault == "truncated")
                state["audit"].append(edit)
                if edit != "D":
                    if digest:
                        digest.update(b"\n")
                    digest = state["digest"] = digest or sha256()
                    digest.update(f"{role}:{text}".encode())
            yield result(done)
        if state:
            yield result([state])

    def result(done: list[dict]) -> pa.RecordBatch:
        rows = [s | {"audit": "".join(s["audit"]), "repaired_sha256": s.get("digest", sha256()).hexdigest()} for s in done]
        counts = [(c, pa.int64()) for c in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")]
        return pa.RecordBatch.from_pylist(rows, pa.schema([*counts, ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    ordered = script.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    schema = "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    return ordered.select("conv_id", "edit", "old_role", "fault", "role", "text").mapInArrow(run, schema)


def turn_gaps(conversations: DataFrame) -> DataFrame:
    """Per conversation, how many turn numbers are missing between its first and last; 0 without numbers."""
    n = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return conversations.groupBy("conv_id").agg(F.coalesce(n, F.lit(0)).cast("long").alias("gaps"))
