"""Grouping spelling variants: words one letter apart, each led to its usual form.

Two words are near when one letter is inserted, deleted or replaced.  Such an
error lies in one half of a word and leaves the other as it is, so a word is
searched twice: with its first half exact and one error in the rest, and with
its last half exact and one error before it.  Both searches run on an FM-index
of the vocabulary with delimiters around its words, which narrows an interval of
suffix ranks letter by letter, forwards or backwards.

The exact half is also how Spark deals out the work: only words that share a
half meet in a task, which builds its index from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.session import new_workspace

#: Rows that one index is built from, and words of one half that may meet in it.
INDEX_ROWS = 60_000
MOST_SHARING = 30_000
#: Queries whose searches are widened together.
QUERY_SLICE = 8192
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every run of Latin letters in ``text``, with A-Z in lower case, as a row ``word``; other columns stay."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    others = [F.col(f"`{name}`") for name in docs.columns if name not in (text, "word")]
    return docs.select(*others, F.explode(F.split(lower, r"[^a-zÀ-ÿ]+")).alias("word")).where("word != ''")


class WordIndex:
    """An FM-index of different words, read from their first letter on.

    The indexed text holds the words backwards between delimiters, so a
    backward search follows a word from its first letter to its last.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join(["", *(w[::-1] for w in words), ""]).encode("utf-32-le"), dtype="<u4")
        self.alphabet, codes = np.unique(text, return_inverse=True)
        self.size, self.letters = len(text), len(self.alphabet)
        order = self._suffixes(codes.astype(np.int64), max(map(len, words), default=0) + 2)
        self.before = codes[order - 1]
        #: Letter and rank of every suffix, sorted by the letter before it.
        self._steps = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self._word = np.searchsorted(np.flatnonzero(codes == 0), order)

    def _suffixes(self, codes: np.ndarray, depth: int) -> np.ndarray:
        """Suffix ranks by prefix doubling, as deep as any search goes."""
        bits = max(1, int(self.letters).bit_length())
        reach = 63 // bits
        padded = np.concatenate([codes, np.zeros(reach, dtype=np.int64)])
        key = np.zeros(len(codes), dtype=np.int64)
        for i in range(reach):
            key = key << bits | padded[i : i + len(codes)]
        while True:
            order = np.argsort(key, kind="stable")
            ranks = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            if reach >= depth or ranks[-1] == len(codes) - 1:
                return order
            place = np.empty_like(order)
            place[order] = ranks + 1
            after = np.concatenate([place[reach:], np.zeros(min(reach, len(codes)), dtype=np.int64)])
            key = place * (len(codes) + 1) + after[: len(codes)]
            reach *= 2

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of what was matched and one letter more."""
        first = letter * (self.size + 1)
        return np.searchsorted(self._steps, first + low), np.searchsorted(self._steps, first + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that can follow, as positions of intervals and letters."""
        sizes = high - low
        wide = np.flatnonzero(sizes > self.letters)
        narrow = np.flatnonzero(sizes <= self.letters)
        counts = sizes[narrow]
        owner = np.repeat(narrow, counts)
        ranks = np.arange(counts.sum()) + np.repeat(low[narrow] - (np.cumsum(counts) - counts), counts)
        pairs = np.unique(owner * self.letters + self.before[ranks])
        at = np.concatenate([pairs // self.letters, np.repeat(wide, self.letters)])
        letters = np.concatenate([pairs % self.letters, np.tile(np.arange(self.letters), len(wide))])
        return at[letters > 0], letters[letters > 0]

    def one_error(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of queries and of words that differ by one letter after the first ``exact`` ones."""
        lengths = np.fromiter(map(len, queries), dtype=np.int64, count=len(queries))
        text = np.frombuffer("".join(queries).encode("utf-32-le"), dtype="<u4")
        codes = np.minimum(np.searchsorted(self.alphabet, text), self.letters - 1)
        codes = np.append(np.where(self.alphabet[codes] == text, codes, self.letters), 0)
        starts = np.cumsum(lengths) - lengths

        who = np.arange(len(queries))
        low, high = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), np.count_nonzero(self.before == 0))
        hits = []
        for at in range(int(lengths.max(initial=-1)) + 1):
            # All that matches so far without an error; an error may come from the exact part's end on.
            free = np.flatnonzero(exact[who] <= at)
            own, own_low, own_high = who[free], low[free], high[free]
            inside = at < lengths[own]
            chosen, letter = self.choices(own_low, own_high)
            more_low, more_high = self.extend(own_low[chosen], own_high[chosen], letter)
            replaced = inside[chosen] & (letter != codes[np.minimum(starts[own[chosen]] + at, len(codes) - 1)])
            hits.append(self._finish(
                codes, starts, lengths,
                np.concatenate([own[chosen], own[chosen][replaced], own[inside]]),
                np.concatenate([more_low, more_low[replaced], own_low[inside]]),
                np.concatenate([more_high, more_high[replaced], own_high[inside]]),
                np.concatenate([np.full(len(chosen), at), np.full(replaced.sum() + inside.sum(), at + 1)]),
            ))
            going = at < lengths[who]
            who, low, high = who[going], low[going], high[going]
            low, high = self.extend(low, high, codes[starts[who] + at])
            who, low, high = who[low < high], low[low < high], high[low < high]
        found = np.unique(np.concatenate([q * self.size + w for q, w in hits])) if hits else np.zeros(0, dtype=np.int64)
        return found // self.size, found % self.size

    def _finish(self, codes, starts, lengths, who, low, high, at) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of the queries exactly, up to the words' ends."""
        queries, words = [who[:0]], [who[:0]]
        while len(who):
            ends = at == lengths[who]
            letter = np.where(ends, 0, codes[np.minimum(starts[who] + at, len(codes) - 1)])
            low, high = self.extend(low, high, letter)
            some = low < high
            queries.append(who[some & ends])
            words.append(self._word[low[some & ends]])
            some &= ~ends
            who, low, high, at = who[some], low[some], high[some], at[some] + 1
        return np.concatenate(queries), np.concatenate(words)


def _search(rows: pa.Table) -> pa.RecordBatch:
    """For every asking row: how many words of its group are near, and the most frequent of them."""
    tiles = rows["tile"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    coded = rows["spelled"].combine_chunks().dictionary_encode()
    spelled, at = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    held, asks = (rows[c].to_numpy().astype(bool) for c in ("held", "asks"))
    exact, backwards = rows["exact"].to_numpy(), rows["backwards"].to_numpy().astype(bool)
    index = WordIndex(spelled)
    members, first = np.unique(tiles[held] * len(spelled) + at[held], return_index=True)
    counts = rows["n"].to_numpy()[held][first]
    asking = np.flatnonzero(asks)
    out = []
    for start in range(0, len(asking), QUERY_SLICE):
        part = asking[start : start + QUERY_SLICE]
        query, near = index.one_error([spelled[i] for i in at[part]], exact[part])
        row = part[query]
        pair = tiles[row] * len(spelled) + near
        place = np.searchsorted(members, pair)
        mine = np.append(members, -1)[place] == pair
        row, near, place = row[mine], near[mine], place[mine]
        # Words that share the first half too were found by the search forwards.
        new = np.fromiter(
            (not back or not spelled[v].endswith(spelled[u][size:]) for back, u, v, size in
             zip(backwards[row].tolist(), at[row].tolist(), near.tolist(), exact[row].tolist())),
            dtype=bool, count=len(row),
        )
        row, near, place = row[new], near[new], place[new]
        found, first, sizes = np.unique(row, return_index=True, return_counts=True)
        names = [spelled[v][::-1] if back else spelled[v] for v, back in zip(near.tolist(), backwards[row].tolist())]
        frequent = (-counts[place]).tolist()
        best = [min(zip(frequent[a : a + k], names[a : a + k])) for a, k in zip(first.tolist(), sizes.tolist())]
        words = [spelled[at[r]][::-1] if backwards[r] else spelled[at[r]] for r in found.tolist()]
        out.append((words, sizes.tolist(), [-n for n, _ in best], [w for _, w in best]))
    columns = [[x for part in column for x in part] for column in zip(*out)] or [[], [], [], []]
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n_near", "near_n", "near"])


def _search_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by ``tile``; whole groups are searched together, as many as fit an index."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count < INDEX_ROWS:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks()
        tile = rows["tile"]
        begins = np.flatnonzero(pc.not_equal(tile.slice(1), tile.slice(0, count - 1)).to_numpy()) + 1
        if len(begins):
            yield _search(rows.slice(0, begins[-1]))
            rows = rows.slice(begins[-1])
        waiting, count = rows.to_batches(), rows.num_rows
    if count:
        yield _search(pa.Table.from_batches(waiting))


def near_words(counted: DataFrame) -> DataFrame:
    """For words with near ones in ``counted``: their number ``n_near`` and the most frequent, ``near`` with ``near_n``.

    There may be a few rows for a word, each for other near words.
    """
    size = F.length("word")
    sides = F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("spelled"), F.lit(0).alias("up")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("spelled"), F.lit(1).alias("up")),
    ))
    rows = counted.select("n", size.alias("size"), sides.alias("side")).select("n", "size", "side.*")
    # The exact half of a word, and of near words with a letter less or more.
    half = [F.floor((F.col("size") + F.col("up") + more) / 2).cast("int") for more in (0, -1, 1)]
    rows = rows.select("*", half[0].alias("exact"), F.explode(F.array_distinct(F.array(*half))).alias("shared"))
    rows = rows.withColumn("half", F.concat_ws(" ", F.substring("spelled", F.lit(1), F.col("shared")), "up"))
    asks = F.col("exact") == F.col("shared")

    # Halves that very many words share are searched block by block, all pairs of blocks.
    common = rows.groupBy("half").count().where(F.col("count") > MOST_SHARING)
    common = common.select("half", F.ceil(F.col("count") / MOST_SHARING).cast("int").alias("blocks"))
    rows = rows.join(common, "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("spelled"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    same = F.col("own") == F.col("other")
    pair = F.explode(F.array_compact(F.array(
        F.struct(F.col("own").alias("held_in"), F.col("other").alias("asks_from"), F.lit(True).alias("held"), (asks & same).alias("asks")),
        F.when(asks & ~same, F.struct(F.col("other").alias("held_in"), F.col("own").alias("asks_from"), F.lit(False).alias("held"), F.lit(True).alias("asks"))),
    )))
    rows = rows.withColumn("pair", pair)
    tile = F.concat_ws(" ", "half", "pair.held_in", "pair.asks_from").alias("tile")
    rows = rows.select(tile, "spelled", "n", "exact", "backwards", "pair.held", "pair.asks")
    rows = rows.repartition("tile").sortWithinPartitions("tile")
    return rows.mapInArrow(_search_groups, "word string, n_near long, near_n long, near string")


def last_forms(forms: DataFrame) -> DataFrame:
    """For rows (``word``, ``form``): ``word`` and ``root``, where following the forms ends.

    Forms don't go in circles.  Every round doubles the steps taken.
    """
    spark = forms.sparkSession
    folder = new_workspace(spark, "roots")
    rows, step = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while True:
        rows.write.parquet(f"{folder}/{step}")
        rows = spark.read.schema("word string, root string, moved boolean").parquet(f"{folder}/{step}")
        if rows.where("moved").isEmpty():
            return rows.select("word", "root")
        ahead = rows.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        rows = rows.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
        )
        step += 1


def spelling_variants(found: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word that is long and frequent enough, with the form it is a variant of.

    ``found`` has a row with a ``word`` for each occurrence, as :func:`words`
    gives them; NULLs don't count, repeated rows do, and other columns aren't
    read.  ``form`` is the most frequent near word, ties going to the first in
    code-point order, if it occurs at least ``times`` as often as the word
    itself, else NULL; ``root`` is where following the forms ends.  Also returns
    the numbers of occurrences ``n`` and ``form_n`` and of near words
    ``n_near``.  Words of one or two letters have no half to search by, so
    ``least_letters`` is 3 or more.
    """
    if least_letters < 3 or times < 2:
        raise ValueError("variants need 3 letters or more, and forms at least twice as frequent")
    spark = found.sparkSession
    folder = new_workspace(spark, "spelling")
    counted = found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    counted = spark.read.schema("word string, n long").parquet(f"{folder}/words")

    pairs = near_words(counted)
    near = pairs.select("word", F.lit(0).alias("n"), "n_near", F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))
    own = counted.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).alias("best"))
    rows = near.union(own).groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    form_n = -F.col("best.less")
    usual = form_n >= times * F.col("n")
    rows = rows.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", "n_near", F.when(usual, form_n).alias("form_n"))
    rows.write.parquet(f"{folder}/forms")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/forms")
    roots = last_forms(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
