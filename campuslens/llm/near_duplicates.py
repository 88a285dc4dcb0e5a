"""Near-duplicate classes by weighted MinHash over TF-IDF shingles.

A text is a bag of five-word shingles. A shingle weighs as often as it occurs, times the mean
rarity of its words, so a new word inside a copied passage costs little more than a common one and
copies do not become rare or common by their number. Word rarities come from all documents; only
words in at least ``COMMON`` of the documents are told apart, which bounds their number by the mean
count of different words over ``COMMON``, whatever the size of the corpus.

1. Improved consistent weighted sampling gives each text ``BANDS * ROWS`` samples; two texts agree
   in a sample with a chance equal to their weighted Jaccard similarity.
2. Texts that agree in all samples of a band meet in a bucket. All pairs of a bucket whose samples
   allow a similarity worth verifying end up in one candidate group. Each text is first compared with
   one member, the hub; only texts unlike the hub are compared with all others. Exact copies are one
   text from here on.
3. Within a group, every pair is verified on the full texts, as matrix products over blocks of
   bounded size. A group larger than a block is dealt out as pairs of blocks, so no task holds it.
4. Verified links are joined into classes, named by their smallest id.

A null or blank text is alone in its class. Texts under five words have one shingle. Rows that
repeat an id and a text are one class; ids are taken to name one text. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value
from campuslens.llm.scratch import written
from campuslens.llm.text import SHINGLE_WORDS, Tokenizer, mix, run_hashes

ship_by_value(__name__)

SIMILARITY = 0.8
BANDS, ROWS = 16, 4
COMMON = 0.01
# Different words that a task counts before it hands its counts on.
COUNTED_AT_ONCE = 4_000_000
# Share of equal samples from which a pair is verified. A pair at the threshold stays below it
# with a chance under one in a million.
LEAST_AGREEMENT = 0.5
# Texts and shingles that a block holds.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1_000_000
# Signatures of a bucket that a block holds.
BLOCK_SIGNATURES = 4096


def common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common words, in order, and their rarity relative to all other words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, texts = Tokenizer(), 0
        words, times = [], []

        def counted() -> pa.RecordBatch:
            word, where = np.unique(np.concatenate(words), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate(times), minlength=len(word)).astype(np.int64)
            words.clear()
            times.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for start, end, found, _ in tokenizer.chunks(batch.column(0)):
                texts += end - start
                row = np.repeat(np.arange(end - start, dtype=np.uint64), np.diff(found.first))
                # A word counts once per text.
                once = np.unique((found.hashes & ~np.uint64(0xFFFF)) | (row & np.uint64(0xFFFF))) & ~np.uint64(0xFFFF)
                word, n = np.unique(once, return_counts=True)
                words.append(word)
                times.append(n)
                if sum(map(len, words)) > COUNTED_AT_ONCE:
                    yield counted()
        if words:
            yield counted()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([texts], pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Of the single words only those in several texts are written; most words are in one.
    counts = written(counts.where("word is null or n > 1"), "word-counts")
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    least = max(2.0, COMMON * total)
    common = counts.where("word is not null").where(F.col("n") >= least).collect()
    words = np.array([r[0] for r in common], dtype=np.int64).view(np.uint64)
    rarity = np.log(1 + total / np.array([r[1] for r in common], dtype=float)) / np.log(1 + total / least) if common else np.zeros(0)
    order = np.argsort(words)
    return words[order], rarity[order]


class Shingler:
    """Weighted shingles of texts, given the common words and their rarities."""

    def __init__(self, words: np.ndarray, rarity: np.ndarray) -> None:
        self._words, self._rarity, self._tokenizer = words, rarity, Tokenizer()

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(row, shingle of each place, weight of each place) per text, in order."""
        for start, end, found, _ in self._tokenizer.chunks(column):
            rare = np.ones(len(found.hashes))
            if len(self._words):
                known = found.hashes & ~np.uint64(0xFFFF)
                at = np.minimum(np.searchsorted(self._words, known), len(self._words) - 1)
                rare = np.where(self._words[at] == known, self._rarity[at], 1.0)
            runs = run_hashes(found.hashes, SHINGLE_WORDS)
            sums = np.concatenate([[0.0], np.cumsum(rare)])
            for i in range(end - start):
                low, high = int(found.first[i]), int(found.first[i + 1])
                if high - low >= SHINGLE_WORDS:
                    last = high - SHINGLE_WORDS + 1
                    yield start + i, runs[low:last], (sums[low + SHINGLE_WORDS : high + 1] - sums[low:last]) / SHINGLE_WORDS
                elif high > low:
                    yield start + i, run_hashes(found.hashes[low:high], high - low), np.array([rare[low:high].mean()])
                else:
                    yield start + i, np.zeros(0, np.uint64), np.zeros(0)


class Sampler:
    """Improved consistent weighted sampling with ``BANDS * ROWS`` hash functions.

    For each function, a shingle draws r, c and beta by bits of its hash. Its weight is rounded
    down to a level on a grid that r and beta set, and the shingle with the least value for
    its level is the sample. Equal shingles with weights on one level give equal samples.
    """

    SLICE = 4096

    def __init__(self) -> None:
        draws, n = np.random.default_rng(11), 1 << 16
        r = draws.gamma(2.0, 1.0, n)
        self._beta = draws.random(n)
        self._log_c = np.log(draws.gamma(2.0, 1.0, n)).astype(np.float32)
        self._offset = (r * (self._beta - 1)).astype(np.float32)
        self._r, self._per_r, self._beta = r.astype(np.float32), (1 / r).astype(np.float32), self._beta.astype(np.float32)
        self._factors = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1))[:, None]

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit sample per function: the drawn shingle and its level."""
        unique, where = np.unique(shingles, return_inverse=True)
        log_weight = np.log(np.bincount(where, weights=weights)).astype(np.float32)
        every = np.arange(BANDS * ROWS)
        least, sample = np.full(BANDS * ROWS, np.inf, np.float32), np.zeros(BANDS * ROWS, np.uint64)
        for low in range(0, len(unique), self.SLICE):
            part = unique[low : low + self.SLICE]
            bits = (part * self._factors).view(np.uint16).reshape(BANDS * ROWS, len(part), 4)
            grid, c = bits[:, :, 3].astype(np.intp), bits[:, :, 2].astype(np.intp)
            level = np.floor(log_weight[low : low + self.SLICE] * self._per_r[grid] + self._beta[grid])
            value = self._log_c[c] + self._offset[grid] - self._r[grid] * level
            best = value.argmin(axis=1)
            better = value[every, best] < least
            least = np.where(better, value[every, best], least)
            drawn = part[best] * np.uint64(31) + level[every, best].astype(np.int64).view(np.uint64)
            sample = np.where(better, drawn, sample)
        return mix(sample)


def _signatures(docs: DataFrame, rarities: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, a hash of the words, their number, the samples as bytes and the band keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, sampler = Shingler(*rarities), Sampler()
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            size, marks, bands = [], [], []
            for _, shingles, weights in shingler.texts(batch.column(1)):
                size.append(len(shingles))
                if not len(shingles):
                    marks.append(None)
                    bands.append(None)
                    continue
                samples = sampler.samples(shingles, weights)
                keys = np.zeros(BANDS, dtype=np.uint64)
                for column in samples.reshape(BANDS, ROWS).T:
                    keys = mix(keys + column)
                marks.append((samples & np.uint64(0xFFFF)).astype(np.uint16).tobytes())
                bands.append((keys ^ band).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(marks, pa.binary()), pa.array(bands, pa.list_(pa.int64())), batch.column(2)],
                ["doc_id", "shingles", "samples", "bands", "copy"],
            )

    text = F.col("text").cast("string")
    copy = F.when(text.isNotNull(), F.md5(text.cast("binary")))
    return docs.select("doc_id", text, copy.alias("copy")).mapInArrow(
        sign, f"doc_id {kind}, shingles long, samples binary, bands array<long>, copy string"
    )


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for ``links`` (a, b) with a > b.

    In each round every node first links its larger neighbours, then its smaller ones, to the
    smallest node it knows, so paths halve. A hot node's links are folded in each task before
    they move, and each round starts from a written table.
    """
    links, before = written(links.select("a", "b").distinct(), "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        larger = links.join(least, "b").select("a", F.col("m").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = written(smaller.union(root).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _agreement(a: str, b: str) -> str:
    """SQL for the number of equal 16-bit samples of two signatures."""
    parts = [f"cast(substring({a}, {2 * k + 1}, 2) = substring({b}, {2 * k + 1}, 2) as int)" for k in range(BANDS * ROWS)]
    return " + ".join(parts)


def candidate_links(signed: DataFrame) -> DataFrame:
    """(a, b), a > b: links that join all texts that share a bucket and agree in enough samples."""
    members = signed.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    # The bucket's own hash picks its hub, so bands differ in whom they compare with first.
    pick = F.min(F.struct(F.xxhash64("id", "bucket").alias("h"), F.col("id").alias("hub")))
    hubs = members.groupBy("bucket").agg(pick.alias("p"), F.count("*").alias("n")).where("n > 1").select("bucket", "p.hub", "n")
    met = written(members.join(hubs, "bucket"), "bucket-members")
    marks = signed.select(F.col("doc_id").alias("id"), "samples")
    near = (
        met.where("id <> hub").select("id", "hub").distinct()
        .join(marks, "id")
        .join(marks.select(F.col("id").alias("hub"), F.col("samples").alias("hub_samples")), "hub")
        .where(F.expr(f"{_agreement('samples', 'hub_samples')} >= {int(LEAST_AGREEMENT * BANDS * ROWS)}"))
        .select("id", "hub")
    )
    near = written(near, "hub-links")
    links = near.union(_links_beside_hubs(met, near, marks))
    return links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _links_beside_hubs(met: DataFrame, near: DataFrame, marks: DataFrame) -> DataFrame:
    """(a, b): links between members of a bucket of which one at least is unlike the hub.

    Members like the hub are joined through it, so they need no comparison among themselves.
    """
    known = near.withColumn("near", F.lit(True))
    # A bucket of two is its hub and one other, which were compared.
    state = met.where("n > 2").join(known, ["id", "hub"], "left").select(
        "id", "bucket", "n", F.coalesce("near", F.col("id") == F.col("hub")).alias("near")
    )
    unlike = state.where("not near").groupBy("bucket").agg(F.count("*").alias("unlike"))
    # A large bucket has blocks of members unlike the hub, then blocks of the others. The former meet
    # every block once, the latter only the former.
    size, whole = F.lit(BLOCK_SIGNATURES), F.col("n") <= BLOCK_SIGNATURES
    first = F.when(whole, 1).otherwise(F.ceil(F.col("unlike") / size)).cast("int")
    rest = F.when(whole, 0).otherwise(F.ceil((F.col("n") - F.col("unlike")) / size)).cast("int")
    at = F.xxhash64("id")
    placed = state.join(unlike, "bucket").select("id", "bucket", "near", first.alias("first"), rest.alias("rest")).withColumn(
        "block", F.when(F.col("near") & (F.col("rest") > 0), F.col("first") + F.pmod(at, "rest")).otherwise(F.pmod(at, "first")).cast("int")
    )
    others = F.sequence(F.lit(0), F.col("first") - 1 + F.when(F.col("near"), 0).otherwise(F.col("rest")))
    meetings = F.transform(others, lambda o: F.struct(F.least("block", o).alias("left"), F.greatest("block", o).alias("right")))
    dealt = placed.select("id", F.explode(meetings).alias("m"), "bucket").select("id", F.xxhash64("bucket", "m.left", "m.right").alias("meeting"))
    kind = marks.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
            samples = np.frombuffer(b"".join(table["samples"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
            root = np.arange(len(samples))
            for low, high in zip(bounds[:-1], bounds[1:]):
                root[low:high] = low + _agreeing(samples[low:high])
            linked = np.flatnonzero(root != np.arange(len(root)))
            ids = table["id"].combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))], ["a", "b"])

        # The last meeting of a batch may go on in the next one.
        open_rows = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if open_rows is None else pa.concat_tables([open_rows, table])
            meeting = table["meeting"].to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(meeting[1:] != meeting[:-1]) + 1])
            open_rows = table.slice(bounds[-1])
            if len(bounds) > 1:
                yield links(table.slice(0, bounds[-1]), bounds)
        if open_rows is not None and len(open_rows):
            yield links(open_rows, np.array([0, len(open_rows)]))

    together = dealt.join(marks, "id").repartition("meeting").sortWithinPartitions("meeting")
    return together.select("id", "samples", "meeting").mapInArrow(compare, f"a {kind}, b {kind}")


def _agreeing(samples: np.ndarray) -> np.ndarray:
    """For each signature, the place of the first one that it agrees with, directly or by steps."""
    root, waiting, columns = np.arange(len(samples)), np.arange(len(samples)), samples.T.copy()
    while len(waiting) > 1:
        first, ahead = waiting[0], [waiting[0]]
        waiting, columns = waiting[1:], columns[:, 1:]
        while ahead and len(waiting):
            equal = (columns == samples[ahead.pop()][:, None]).sum(axis=0, dtype=np.uint8)
            near = equal >= int(LEAST_AGREEMENT * BANDS * ROWS)
            if near.any():
                root[waiting[near]] = first
                ahead.extend(waiting[near])
                waiting, columns = waiting[~near], columns[:, ~near]
    return root


def _verified(texts: list[tuple[np.ndarray, np.ndarray]], n_left: int) -> np.ndarray:
    """For each text, the place of the first text of its component.

    With ``n_left`` below the number of texts, only pairs across that border are compared.
    """
    n = len(texts)
    places = np.repeat(np.arange(n), [len(s) for s, _ in texts])
    shingle, weight = np.concatenate([s for s, _ in texts]), np.concatenate([w for _, w in texts])
    # The second occurrence of a shingle in a text is a feature of its own, so weights add up.
    order = np.lexsort((shingle, places))
    s, p = shingle[order], places[order]
    new = np.ones(len(s), dtype=bool)
    new[1:] = (s[1:] != s[:-1]) | (p[1:] != p[:-1])
    firsts = np.flatnonzero(new)
    nth = np.arange(len(s)) - np.repeat(firsts, np.diff(np.append(firsts, len(s))))
    feature, column, times = np.unique(s + mix(nth.astype(np.uint64)), return_inverse=True, return_counts=True)
    total = np.bincount(p, weights=weight[order], minlength=n)
    shared = np.zeros((n_left, n - n_left) if n_left < n else (n, n), dtype=np.float32)
    # Features of one text add nothing to any pair.
    keep = times[column] > 1
    number = np.cumsum(times > 1) - 1
    column, row, value = number[column[keep]], p[keep], np.sqrt(weight[order][keep])
    by_column = np.argsort(column, kind="stable")
    column, row, value = column[by_column], row[by_column], value[by_column]
    width = 4096
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = value[a:b]
        shared += part[:n_left] @ part[n_left:].T if n_left < n else part @ part.T
    rows, columns = (total[:n_left], total[n_left:]) if n_left < n else (total, total)
    near = shared >= (SIMILARITY - 1e-5) * (rows[:, None] + columns[None, :] - shared)
    root = np.arange(n)
    a, b = np.nonzero(near)
    b = b + (n_left if n_left < n else 0)
    while True:
        low = np.minimum(root[a], root[b])
        new_root = root.copy()
        np.minimum.at(new_root, a, low)
        np.minimum.at(new_root, b, low)
        new_root = new_root[new_root]
        if (new_root == root).all():
            return root
        root = new_root


def verified_links(docs: DataFrame, groups: DataFrame, rarities: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(a, b), a > b: links that join the texts of ``groups`` (id, grp, shingles) at the threshold."""
    sizes = groups.groupBy("grp").agg(F.count("*").alias("n"), F.sum("shingles").alias("s"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("s") / BLOCK_SHINGLES)).cast("int")
    placed = groups.join(sizes.select("grp", blocks.alias("blocks")), "grp").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    # Each block meets itself and every other block once.
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right")),
    )
    dealt = placed.select("id", "grp", "block", F.explode(meetings).alias("m")).select("id", "grp", "block", "m.left", "m.right")
    # Candidates grow with the corpus, so they are never broadcast.
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).join(dealt.hint("merge"), "id")
    kind = docs.schema["doc_id"].dataType.simpleString()

    made: list[Shingler] = []  # one per task

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ids, block = table["id"].combine_chunks(), table["block"].to_numpy()
        if not made:
            made.append(Shingler(*rarities))
        bags = [(s, w) for chunk in table["text"].chunks for _, s, w in made[0].texts(chunk)]
        n_left = int((block == block[0]).sum())
        root = _verified(bags, n_left)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(root[linked]))})

    found = texts.groupBy("grp", "left", "right").applyInArrow(verify, f"a {kind}, b {kind}")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id among the documents it is near to, directly or by steps."""
    rarities = common_words(docs)
    signed = written(_signatures(docs, rarities), "signatures")
    copies = signed.where("shingles > 0").groupBy("copy").agg(F.min("doc_id").alias("first"))
    firsts = written(
        signed.join(copies, "copy").where("doc_id = first").dropDuplicates(["doc_id"]).drop("first"), "distinct-texts"
    )
    grouped = components(candidate_links(firsts))
    members = grouped.union(grouped.select("root", "root").distinct()).toDF("id", "grp")
    members = written(members.join(firsts.select(F.col("doc_id").alias("id"), "shingles"), "id"), "candidate-groups")
    classes = components(verified_links(docs, members, rarities))
    by_copy = copies.join(classes, F.col("first") == F.col("node"), "left").select(
        "copy", F.coalesce("root", "first").alias("class_id")
    )
    return signed.select("doc_id", "copy", "shingles").join(by_copy, "copy", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id; repeated rows of it are one row.

    Documents without an id are kept, once per text.
    """
    others = written(near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"), "near-duplicates")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def document_classes(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
