"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional opening system message and then pairs of a user and an assistant
message. For every other one this module finds the cheapest edits that make it sound: keep a message,
give it another role, delete it, or insert an empty one. The edits are written as an audit, one letter
each (K, R, D, I), so that a person can see what was done and ``repaired_messages`` can do it again.

Messages stream through in order. After each one, at most four partial repairs are alive, one for each
role that may come last. They share their common beginnings as linked nodes (``Audits``), so keeping a
repair costs one node a message, and two repairs of equal cost are compared without spelling them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from punctual.llm.tables import ready, with_columns_of

WHITE = " \t\n\x0b\x0c\r"
SOUND_NEIGHBOURS = ("su", "ua", "au")
# Which message came last: none yet, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Audits:
    """Strings of edits that share their beginnings.

    Node 0 is the empty string; every other node adds one letter to an older one. A node knows its ancestors
    1, 2, 4, ... letters back and a rolling hash of its whole string, so the first difference of two strings
    is found in a logarithmic number of steps. Equal hashes are only trusted after a look at the letters.
    """

    def __init__(self, modulus: int = (1 << 61) - 1):
        self._modulus = modulus
        self._clear(b"")

    def _clear(self, settled: bytes) -> None:
        self.settled = settled
        self.letters, self.depths, self._hashes, self._back = [""], [0], [0], [()]

    def __len__(self) -> int:
        return len(self.letters)

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` and one more letter."""
        back, step = [node], 0
        while step < len(self._back[back[step]]):
            back.append(self._back[back[step]][step])
            step += 1
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self._hashes.append((self._hashes[node] * 1_000_003 + ord(letter)) % self._modulus)
        self._back.append(tuple(back))
        return len(self.letters) - 1

    def _cut(self, node: int, depth: int) -> int:
        """The first ``depth`` letters of a node."""
        while self.depths[node] > depth:
            step = (self.depths[node] - depth).bit_length() - 1
            node = self._back[node][step]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal, letter by letter until they share a node."""
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self._back[a][0], self._back[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        if x == y:
            return self.depths[a] < self.depths[b]
        for step in reversed(range(len(self._back[x]))):
            if step < len(self._back[x]) and self._hashes[self._back[x][step]] != self._hashes[self._back[y][step]]:
                x, y = self._back[x][step], self._back[y][step]
        if self.letters[x] != self.letters[y] and self._same(self._back[x][0], self._back[y][0]):
            return self.letters[x] < self.letters[y]
        return self.text(a) < self.text(b)  # two hashes were equal by chance

    def text(self, node: int) -> str:
        """The letters of a node that are not settled."""
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self._back[node][0]
        return "".join(reversed(letters))

    def settle(self, nodes: list[int]) -> list[int]:
        """Forget all but the given nodes, and store the beginning that they share once, as plain bytes.

        Returns the new numbers of the nodes.
        """
        depth = min(self.depths[n] for n in nodes)
        low, tops = 0, [self._cut(n, depth) for n in nodes]
        while low < depth:
            middle = (low + depth + 1) // 2
            if len({self._cut(n, middle) for n in tops}) == 1:
                low = middle
            else:
                depth = middle - 1
        texts = [self.text(n) for n in nodes]
        self._clear(self.settled + texts[0][:low].encode())
        known, out = {}, []
        for text in texts:
            node = 0
            for letter in text[low:]:
                if (node, letter) not in known:
                    known[node, letter] = self.add(node, letter)
                node = known[node, letter]
            out.append(node)
        return out


class Repairs:
    """The cheapest repairs of the messages seen so far, for each role that can come last."""

    SETTLE_NODES = 1 << 16

    def __init__(self, modulus: int = (1 << 61) - 1):
        self._audits = Audits(modulus)
        # For each last role: cost, audit and the running checksum of the repaired messages.
        self._best = {NOTHING: (0, 0, None)}
        self._limit = self.SETTLE_NODES

    def _offer(self, found: dict, last: int, cost: int, came_from: int, letter: str, line) -> None:
        old = found.get(last)
        if old is not None and old[0] < cost:
            return
        node = self._audits.add(self._best[came_from][1], letter)
        if old is None or cost < old[0] or self._audits.less(node, old[1]):
            found[last] = (cost, node, came_from, line)

    def _take(self, found: dict) -> dict:
        """Extend the checksums of the chosen repairs by the line that each one adds, if any."""
        out = {}
        for last, (cost, node, came_from, line) in found.items():
            digest = self._best[came_from][2]
            if line is not None:
                if digest is None:
                    digest = hashlib.sha256()
                else:
                    digest = digest.copy()
                    digest.update(b"\n")
                for part in line:
                    digest.update(part)
            out[last] = (cost, node, digest)
        return out

    def _insert(self) -> None:
        """Between two messages, an empty one may be put in; twice, for a missing pair."""
        for last, sources in ((USER, (NOTHING, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            found, old = {}, self._best.get(last)
            for source in sources:
                if source in self._best and (old is None or self._best[source][0] + INSERT_COST <= old[0]):
                    self._offer(found, last, self._best[source][0] + INSERT_COST, source, "I", (ROLES[last].encode(), b":"))
            if found and (old is None or found[last][0] < old[0] or self._audits.less(found[last][1], old[1])):
                self._best |= self._take(found)

    def message(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Go on with the next message."""
        self._insert()
        found: dict = {}
        for last, (cost, _, _) in self._best.items():
            self._offer(found, last, cost + DELETE_COST, last, "D", None)
        if not must_go:
            body = b":" + text.encode()
            for last, (cost, _, _) in self._best.items():
                cost += TRUNCATED_COST if truncated else 0
                follower = ASSISTANT if last == USER else USER
                if role[:1] == "s" and last == NOTHING:
                    self._offer(found, SYSTEM, cost, last, "K", (role.encode(), body))
                if role[:1] == ("a" if last == USER else "u"):
                    self._offer(found, follower, cost, last, "K", (role.encode(), body))
                else:
                    self._offer(found, follower, cost + REROLE_COST, last, "R", (ROLES[follower].encode(), body))
        self._best = self._take(found)
        if len(self._audits) > self._limit:
            self._settle()

    def _settle(self) -> None:
        new = self._audits.settle([node for _, node, _ in self._best.values()])
        self._best = {last: (cost, node, digest) for (last, (cost, _, digest)), node in zip(self._best.items(), new)}
        self._limit = max(self.SETTLE_NODES, 2 * len(self._audits))

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and checksum (SHA-256) of the cheapest repair of all messages."""
        self._insert()
        ends = [self._best[last] for last in (NOTHING, ASSISTANT) if last in self._best]
        best = ends[0]
        for other in ends[1:]:
            if other[0] < best[0] or other[0] == best[0] and self._audits.less(other[1], best[1]):
                best = other
        digest = best[2] or hashlib.sha256()
        return best[0], self._audits.settled.decode() + self._audits.text(best[1]), digest.hexdigest()


def _marked(rows: DataFrame, conversation: str) -> DataFrame:
    """One column ``conversation``, then turn, role, text (NULL role or text: one space) and each message's fault.

    The window's rows are also what the repair needs together, so both use one shuffle.
    """
    cleaned = rows.select(F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                          F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                          F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    seen = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    bare = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(bare == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return cleaned.repartition("conversation").withColumn("fault", fault)


def _order() -> list:
    return [F.col("turn").asc_nulls_first(), "role", "text", F.expr("fault <=> 'duplicate'")]


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "text", "fault")))


def _audit(messages: Iterator[tuple]) -> dict:
    """Go through the messages of one conversation once, holding none of them."""
    repairs, faults = Repairs(), {"blank": 0, "duplicate": 0, "truncated": 0}
    first = turn_before = role_before = None
    turns = illegal = 0
    for _, turn, role, text, fault in messages:
        if turn is not None:
            first = turn if first is None else first
            turns += turn != turn_before
            turn_before = turn
        if role_before is not None:
            illegal += role_before[:1] + role[:1] not in SOUND_NEIGHBOURS
        role_before = role
        if fault:
            faults[fault] += 1
        repairs.message(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    cost, audit, digest = repairs.result()
    return {"gaps": 0 if first is None else turn_before - first + 1 - turns, **faults, "illegal": illegal,
            "cost": cost, "audit": audit, "repaired_sha256": digest}


def audit_conversations(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows`` (``conversation``, turn, role, text).

    Messages are taken by turn (NULL first), then role and text. Each one's first fault counts: ``blank``
    (white space only), ``duplicate`` (same role and text earlier) or ``truncated`` (does not end in ``.``,
    ``!`` or ``?``). Deleting costs 3 and is required for blanks and duplicates, another role and an inserted
    empty message cost 2, a truncated message that stays costs 1. Of equally cheap audits the least string wins.

    Returns one row per conversation: ``conversation``, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours that may not follow each other), cost, audit, and
    repaired_sha256, the checksum of the repaired ``role:text`` lines.

    NULL conversations form one of their own; a NULL role or text counts as one space; repeated rows are
    duplicates; an empty table gives no rows. Other columns are ignored. A checksum needs its bytes in order,
    so a conversation passes through one task, message by message; memory there grows by the audit only.
    """
    ready(rows.sparkSession)
    added = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired_sha256 string")
    marked = _marked(rows, conversation)
    schema = with_columns_of(marked, ("conversation",), added)
    arrow = to_arrow_schema(schema)

    def run(batches):
        out = []
        for key, messages in groupby(_messages(batches), key=lambda m: m[0]):
            out.append({"conversation": key} | _audit(messages))
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, arrow)

    ordered = marked.sortWithinPartitions("conversation", *_order())
    return ordered.mapInArrow(run, schema).withColumnRenamed("conversation", conversation)


def repaired_messages(rows: DataFrame, audits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The conversations after their audits' edits: ``conversation``, position (from 1), edit, role, text.

    ``audits`` is the result of ``audit_conversations`` for the same rows.
    """
    marked = _marked(rows, conversation)
    place = Window.partitionBy("conversation").orderBy(*_order())
    messages = marked.withColumn("message", F.row_number().over(place)).select("conversation", "message", "role", "text")
    edits = (audits.select(F.col(conversation).alias("of"), F.posexplode(F.split("audit", "")).alias("step", "edit"))
             .where("edit <> ''")
             .withColumn("used", F.count_if(F.col("edit") != "I").over(Window.partitionBy("of").orderBy("step"))))
    met = edits.join(messages, F.col("of").eqNullSafe(F.col("conversation")) & (F.col("used") == F.col("message"))
                     & (F.col("edit") != "I"), "left").where("edit <> 'D'")
    line = Window.partitionBy("of").orderBy("step")
    opened = F.first(F.when(F.col("edit") == "K", F.left("role", F.lit(1)) == "s").otherwise(F.lit(False))).over(line)
    position = F.row_number().over(line)
    asks = (position - opened.cast("int")) % 2 == 1
    role = F.when(F.col("edit") == "K", F.col("role")).when(asks, "user").otherwise("assistant")
    return met.select(F.col("of").alias(conversation), position.alias("position"), "edit", role.alias("role"),
                      F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
