"""What the lists that reach a user have in common: candidates counted user by user.

Pairs of a user and a candidate are many times more than the lists they come from.
So whole lists are sent to their users, and pairs only exist for the few users
that a task looks at together. Spark deals the users to the tasks and sorts their
lists; a batch of users is then counted with a few array operations. Very long lists
would still have a copy for each of their many members, so every task gets one copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinword.functions.runs import whole_runs
from kinword.session import shuffle_partitions


def packed(ids: Column) -> Column:
    """An ID array for a shuffle: 32 bits for each ID if that is enough for all of them."""
    fits = F.coalesce((F.array_min(ids) >= -(2**31)) & (F.array_max(ids) < 2**31), F.lit(True))
    return F.struct(F.when(fits, ids.cast("array<int>")).alias("short"), F.when(~fits, ids).alias("long"))


def unpacked(ids: Column) -> Column:
    """The array that :func:`packed` was given."""
    return F.coalesce(ids["short"].cast("array<bigint>"), ids["long"])


#: A list of more members is sent once to every task, not once to every member.
LONG_LIST = 1000
#: Entries of lists that a task counts at a time, unless one user has more.
ENTRIES = 1 << 21


def _gathered(shared: DataFrame, own: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """All lists where their users are counted; long ones come first, without a user."""
    tasks = shuffle_partitions(shared.sparkSession)
    itself = F.col("itself") if "itself" in shared.columns else F.lit(False)
    task = F.col("task") if "task" in shared.columns else F.lit(None).cast("int")
    more = [c for c in ("notes", "owner") if c in shared.columns]
    lists = shared.select("user_id", "ids", F.lit(False).alias("own"), itself.alias("itself"), task.alias("task"), *more).unionByName(
        own.select("user_id", "ids", F.lit(True).alias("own"), F.lit(False).alias("itself"), F.lit(None).cast("int").alias("task")),
        allowMissingColumns=True,
    )
    if users is not None:
        asked = users.select("user_id", F.lit(True).alias("_asked"))
        lists = lists.join(asked, "user_id", "left").where(F.col("_asked") | F.col("user_id").isNull())
    lists = lists.withColumn("task", F.coalesce("task", F.pmod(F.hash("user_id"), F.lit(tasks))))
    dealt = lists.repartitionById(tasks, "task").sortWithinPartitions(F.asc_nulls_first("user_id"))
    return dealt.select("user_id", "own", "itself", unpacked(F.col("ids")).alias("ids"), *more)


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every stretch, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class _LongLists:
    """The long lists of a task, numbered from the longest on, and their ``notes`` if any."""

    def __init__(self, lists: list[np.ndarray], notes: list[np.ndarray] | None = None) -> None:
        if notes:
            orders = [np.argsort(ids) for ids in lists]
            first = sorted(range(len(lists)), key=lambda i: len(lists[i]), reverse=True)
            self.notes = np.concatenate([notes[i][orders[i]] for i in first])
        else:
            self.notes = np.zeros(0, np.int64)
        lists = sorted((np.sort(ids) for ids in lists), key=len, reverse=True)
        self.lengths = np.array([len(ids) for ids in lists], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.concatenate([np.zeros(0, np.int64), *lists])
        self.names, code = np.unique(self.ids, return_inverse=True)
        number = np.repeat(np.arange(len(lists)), self.lengths)
        self._entries = number * len(self.names) + code
        order = np.lexsort((number, code))
        self._holders = number[order]
        self._first = np.append(np.searchsorted(code[order], np.arange(len(self.names))), len(order))

    def of(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many lists hold each user, and their numbers, user by user."""
        at, known = self._place(users)
        count = np.where(known, self._first[np.minimum(at + 1, len(self.names))] - self._first[at], 0)
        return count, self._holders[_stretches(self._first[at], count)]

    def hold(self, number: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether the list of each number holds the ID beside it."""
        at, known = self._place(ids)
        return known & _among(number * len(self.names) + at, self._entries)

    def _place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.names, ids)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == ids[known]
        return at, known


def _among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _split(batches: Iterator[pa.RecordBatch]) -> tuple[_LongLists, Iterator[pa.RecordBatch]]:
    """The long lists in front, and the rows of users after them."""
    lists: list[np.ndarray] = []
    notes: list[np.ndarray] = []
    for batch in batches:
        n = batch.column("user_id").null_count
        lists += [batch.column("ids")[i].values.to_numpy() for i in range(n)]
        if "notes" in batch.schema.names:
            notes += [batch.column("notes")[i].values.to_numpy() for i in range(n)]
        if n < len(batch):
            return _LongLists(lists, notes), chain([batch.slice(n)], batches)
    return _LongLists(lists, notes), iter(())


class _PairKeys:
    """One number for a user's place and an ID, which sorts much faster than two."""

    def __init__(self, users: int, *known: np.ndarray) -> None:
        known = [x for x in known if len(x)]
        self._low, high, self._names = min(int(x.min()) for x in known), max(int(x.max()) for x in known), None
        if (high - self._low + 1) * users >= 2**63:
            self._names = np.unique(np.concatenate(known))
            self._low, high = 0, len(self._names) - 1
        self._width = high - self._low + 1

    def of(self, place: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return place * self._width + (ids - self._low if self._names is None else np.searchsorted(self._names, ids))

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, candidate = np.divmod(keys, self._width)
        return place, candidate + self._low if self._names is None else self._names[candidate]


def _counted(batches: Iterator[pa.RecordBatch], k: int | None = None, count: Callable | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Per batch of users: the users, and of every candidate the place of its user
    among them, its ID and its count, in the order of user and ID.

    With ``k``, candidates may be missing that are not among the user's ``k`` best. Of the
    longest list that holds a user only those members are then looked at that other lists
    hold too, and as many of the lowest IDs as can matter. ``count`` may take the place of
    :func:`_count_users`.
    """
    long, batches = _split(batches)
    for table, starts in whole_runs(batches, ["user_id"]):
        users = table["user_id"].to_numpy()[starts[:-1]]
        offsets = table["ids"].chunk(0).offsets.to_numpy()
        held, numbers = long.of(users)
        longest = np.full(len(users), -1)
        holder = np.repeat(np.arange(len(users)), held)
        if k is not None:
            first = (np.cumsum(held) - held)[held > 0]
            longest[held > 0] = numbers[first]
            holder, numbers = np.delete(holder, first), np.delete(numbers, first)
        entries = np.diff(offsets[starts]) + np.bincount(holder, long.lengths[numbers], len(users)).astype(np.int64)
        piece = np.cumsum(entries) // ENTRIES
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(users)]])
        for a, b in zip(cuts, cuts[1:]):
            rows = table.slice(starts[a], starts[b] - starts[a])
            of_piece = slice(*np.searchsorted(holder, [a, b]))
            yield (count or _count_users)(rows, users[a:b], np.diff(starts[a : b + 1]), long, holder[of_piece] - a, numbers[of_piece], longest[a:b], k)


def _count_users(
    rows: pa.Table, users: np.ndarray, lists_each: np.ndarray, long: _LongLists, holder: np.ndarray, numbers: np.ndarray, longest: np.ndarray, k: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lists = rows["ids"].chunk(0)
    lengths = np.diff(lists.offsets.to_numpy())
    more = long.lengths[numbers]
    ids = np.concatenate([lists.flatten().to_numpy(), long.ids[_stretches(long.starts[numbers], more)]])
    place = np.concatenate([np.repeat(np.repeat(np.arange(len(users)), lists_each), lengths), np.repeat(holder, more)])
    own, itself = (np.append(np.repeat(rows[name].to_numpy(), lengths), np.zeros(more.sum(), bool)) for name in ("own", "itself"))
    pairs = _PairKeys(len(users), ids, users, long.names)
    keys = pairs.of(place, ids)
    found, counts = np.unique(keys[~own & (itself | (ids != users[place]))], return_counts=True)
    left_out = np.unique(keys[own])
    stays = ~_among(found, left_out)
    found, counts = found[stays], counts[stays]
    if (longest >= 0).any():
        in_longest = lambda place, ids: (longest[place] >= 0) & long.hold(longest[place], ids)
        again = in_longest(*pairs.split(found))
        counts = counts + again
        # So many of the lowest IDs that k new candidates are among them.
        seen = np.concatenate([pairs.split(found[again])[0], pairs.split(left_out)[0][in_longest(*pairs.split(left_out))]])
        at = np.flatnonzero(longest >= 0)
        enough = np.minimum(np.bincount(seen, minlength=len(users))[at] + 1 + k, long.lengths[longest[at]])
        ids, place = long.ids[_stretches(long.starts[longest[at]], enough)], np.repeat(at, enough)
        new = pairs.of(place, ids)[ids != users[place]]
        new = new[~_among(new, found) & ~_among(new, left_out)]
        found, counts = np.append(found, new), np.append(counts, np.ones(len(new), counts.dtype))
        order = np.argsort(found, kind="stable")
        found, counts = found[order], counts[order]
    return users, *pairs.split(found), counts


def _count_noted(
    rows: pa.Table, users: np.ndarray, lists_each: np.ndarray, long: _LongLists, holder: np.ndarray, numbers: np.ndarray, *_: object
) -> tuple[np.ndarray, ...]:
    """As :func:`_count_users`, and of every candidate its note and whether it owns a list
    that holds the user; at last the number of different IDs in each user's own lists."""
    lists = rows["ids"].chunk(0)
    lengths, own = np.diff(lists.offsets.to_numpy()), rows["own"].to_numpy()
    row_place = np.repeat(np.arange(len(users)), lists_each)
    place, ids, is_own = np.repeat(row_place, lengths), lists.flatten().to_numpy(), np.repeat(own, lengths)
    owned = rows["owner"].is_valid().to_numpy()
    owners = rows["owner"].drop_null().to_numpy()
    pairs = _PairKeys(len(users), ids, users, owners, long.names)
    left_out = np.unique(pairs.of(place[is_own], ids[is_own]))
    more = long.lengths[numbers]
    at = _stretches(long.starts[numbers], more)
    keys = np.concatenate([pairs.of(place[~is_own], ids[~is_own]), pairs.of(np.repeat(holder, more), long.ids[at])])
    notes = np.concatenate([rows["notes"].chunk(0).flatten().to_numpy(), long.notes[at]])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    found, counts, notes = keys[first], np.diff(first, append=len(keys)), notes[order[first]]
    place, candidates = pairs.split(found)
    listing = _among(found, np.unique(pairs.of(row_place[owned], owners)))
    stays = ~_among(found, left_out) & (candidates != users[place])
    friends = np.bincount(pairs.split(left_out)[0], minlength=len(users))
    return users, place[stays], candidates[stays], counts[stays], notes[stays], listing[stays], friends


#: Scores that differ by a smaller share of them may be equal but for rounding.
ROUNDING = 1e-9


def best_rated(shared: DataFrame, own: DataFrame, k: int, rate: Callable[..., np.ndarray]) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` as :func:`best_shared` has them, of all
    candidates that can be among a user's ``k`` best by another score, and few others.

    ``shared`` also has the ``owner`` of each list and ``notes``, a number for each of its
    ``ids`` that is the same wherever the ID stands. ``rate(counts, listing, friends, notes)`` gives
    positive scores: ``listing`` tells whether the candidate owns a list that holds the user,
    ``friends`` how many different IDs the user's own lists have. Candidates for whom all
    of that is equal are taken by the lowest ID.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, place, candidates, counts, notes, listing, friends in _counted(batches, None, _count_noted):
            scores = rate(counts, listing, friends[place], notes)
            ends = np.searchsorted(place, np.arange(len(users) + 1))
            least = np.zeros(len(users))
            for i in np.flatnonzero(np.diff(ends) > k):
                least[i] = np.partition(scores[ends[i] : ends[i + 1]], -k)[-k]
            may = np.flatnonzero(scores >= least[place] * (1 - ROUNDING))
            order = may[np.lexsort((candidates[may], listing[may], notes[may], counts[may], place[may]))]
            alike = np.ones(len(order), bool)
            for part in (place, counts, notes, listing):
                alike[1:] &= part[order[1:]] == part[order[:-1]]
            alike[:1] = False
            starts = np.flatnonzero(~alike)
            order = order[np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order))) < k]
            yield pa.RecordBatch.from_arrays([users[place[order]], candidates[order], counts[order]], ["user_id", "candidate_id", "mutual_count"])

    return _gathered(shared, own).mapInArrow(count, "user_id bigint, candidate_id bigint, mutual_count bigint")


def best_shared(shared: DataFrame, own: DataFrame, k: int | None, users: DataFrame | None = None) -> DataFrame:
    """``user_id, candidate_id, mutual_count``: in how many ``shared`` lists of a user each
    candidate stands, for the user's ``k`` best candidates (None: all).

    The members of the user's ``own`` lists are no candidates, nor is the user, except by
    shared lists whose column ``itself`` is true. Both inputs have ``user_id`` and
    :func:`packed` ``ids``; an ID that a list repeats counts each time. Of equal counts the
    lower ID is better. Rows of ``shared`` without a user are long lists without
    repeats for the ``task`` they name. All their members share them, if every task gets
    them and every member has a row, which may be an empty list.
    With ``users`` (distinct ``user_id``), nobody else's candidates are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, place, candidates, counts in _counted(batches, k):
            if k is not None:
                # Most candidates count once; only a user's first k of them can matter.
                once = counts == 1
                so_far = np.concatenate([[0], np.cumsum(once)])
                few = ~once | (so_far[1:] - so_far[np.searchsorted(place, place)] <= k)
                place, candidates, counts = place[few], candidates[few], counts[few]
                order = np.lexsort((candidates, -counts, place))
                sorted_place = place[order]
                order = order[np.arange(len(order)) - np.searchsorted(sorted_place, sorted_place) < k]
                place, candidates, counts = place[order], candidates[order], counts[order]
            yield pa.RecordBatch.from_arrays([users[place], candidates, counts], ["user_id", "candidate_id", "mutual_count"])

    return _gathered(shared, own, users).mapInArrow(count, "user_id bigint, candidate_id bigint, mutual_count bigint")


def count_reached(shared: DataFrame, own: DataFrame) -> DataFrame:
    """``user_id, reached``: how many different candidates (see :func:`best_shared`) a user has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, place, _, _ in _counted(batches):
            yield pa.RecordBatch.from_arrays([users, np.bincount(place, minlength=len(users))], ["user_id", "reached"])

    return _gathered(shared, own).mapInArrow(count, "user_id bigint, reached bigint")
