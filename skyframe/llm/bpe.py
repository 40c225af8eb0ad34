"""Byte-pair encoding of whole tables with a compiled lexicon of frequent words.

The tokenizer is given by a ``tokenizers`` JSON file of the kind: Unicode NFC, white space and case folding, a split pattern, byte-level BPE with
word ends. The most frequent words of the documents are counted, encoded once and compiled into a minimal acyclic transducer: an automaton that shares
both the beginnings and the ends of words, and whose transitions add up to a word's number, under which its ids are found. It is a file of a few
megabytes that every task maps into memory. Words that it lacks are merged by the tokenizer's rules.

Null counts as empty; empty and blank texts have no ids and decode to an empty text. Repeated rows get equal results.
"""

from __future__ import annotations

import functools
import heapq
import io
import itertools
import json
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm import tokenizer_folder
from skyframe.llm.word_hashes import by_pieces
from skyframe.sources.tables import load
from skyframe.storage import new_id, run_folder, write_bytes

#: Words of the lexicon, and letters of each, at most.
LEXICON_WORDS, LONGEST_WORD = 50_000, 64
#: Words that a task remembers, or runs between spaces that it counts, before it starts anew.
REMEMBERED = 150_000
#: Bytes up to which words are merged together with others.
SHORT_WORD = 32
#: Stands between the ids of runs; no token has it.
RUN_END = array("i", [-1]).tobytes()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordRules:
    """How the tokenizer splits a text into words and merges a word's letters into ids."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.pattern = regex.compile("\n|" + parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()

    def words(self, text: str) -> Iterator[str]:
        """The words of a text in order; a special token in the text is a word of its own, and so is a new line, which can keep runs apart."""
        for part in self.special_pattern.split(text) if "<|" in text else (text,):
            if part in self.special:
                yield part
            elif part:
                # Letters are folded one by one, so a sigma at a word's end is no exception.
                yield from self.pattern.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def merged(self, word: str) -> tuple[int, ...]:
        """The ids of a word: the pair of lowest rank, the first of equals, is merged until none is left."""
        if word in self.special:
            return (self.special[word],)
        parts: list[str | None] = [self.letters[b] for b in word.encode()]
        parts[-1] += self.end
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        pair = lambda i: (parts[i], parts[after[i]])
        queue = [(self.ranks[pair(i)], i, pair(i)) for i in range(len(parts) - 1) if pair(i) in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, expected = heapq.heappop(queue)
            if parts[i] is None or after[i] >= len(parts) or pair(i) != expected:
                continue
            gone = after[i]
            parts[i], parts[gone] = parts[i] + parts[gone], None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and pair(k) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair(k)], k, pair(k)))
        return tuple(self.vocabulary[part] for part in parts if part is not None)

    @functools.cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The merges as arrays: first id * 2**32 + second id, ascending, and the rank of each; by rank, the id it gives; the ids of the
        bytes inside a word and, in a second row, at its end."""
        ids = self.vocabulary
        found = sorted((ids[a] << 32 | ids[b], rank) for (a, b), rank in self.ranks.items())
        results = np.zeros(max(self.ranks.values(), default=0) + 1, np.int64)
        for (a, b), rank in self.ranks.items():
            results[rank] = ids[a + b]
        keys, ranks = np.array([*found, (np.iinfo(np.int64).max, 0)], np.int64).T.copy()
        return keys, ranks, results, np.array([[ids.get(self.letters[b] + end, -1) for b in range(256)] for end in ("", self.end)])

    def merged_together(self, words: list[str]) -> list[bytes]:
        """As ``merged``, for many words, with their ids as 32-bit numbers: each round merges one pair of every word that still has one."""
        encoded = [word.encode() for word in words]
        alone = {i: array("i", self.merged(word)).tobytes() for i, word in enumerate(words) if len(encoded[i]) > SHORT_WORD or word in self.special}
        sizes = np.array([0 if i in alone else len(word) for i, word in enumerate(encoded)], np.int64)
        data = np.frombuffer(b"".join(word for i, word in enumerate(encoded) if i not in alone), np.uint8)
        keys, ranks, results, (inside, final) = self.pairs
        ids, owner, place = inside[data], np.repeat(np.arange(len(words)), sizes), np.arange(len(data))
        last = np.cumsum(sizes)[sizes > 0] - 1
        ids[last] = final[data[last]]
        none = np.iinfo(np.int64).max

        def order(at: np.ndarray) -> np.ndarray:
            """Which of a word's pairs comes first: that of lowest rank, then the leftmost."""
            after = np.minimum(at + 1, len(ids) - 1)
            wanted = ids[at] << 32 | ids[after]
            k = np.searchsorted(keys, wanted)
            return np.where((keys[k] == wanted) & (owner[at] == owner[after]) & (after > at), ranks[k] << 32 | place[at], none)

        turn, done = order(place), []
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            least = np.repeat(np.minimum.reduceat(turn, starts), np.diff(starts, append=len(ids)))
            left = least < none
            done.append((owner[~left], ids[~left]))
            at = np.flatnonzero(left & (turn == least))
            ids[at] = results[turn[at] >> 32]
            left[at + 1] = False
            ids, owner, place, turn = ids[left], owner[left], place[left], turn[left]
            at = np.cumsum(left)[at] - 1
            changed = np.concatenate([at, at[at > 0] - 1])
            turn[changed] = order(changed)
        owner, ids = (np.concatenate([part[k] for part in done] or [np.zeros(0, np.int64)]) for k in (0, 1))
        by_word = np.argsort(owner, kind="stable")
        bounds, data = (np.searchsorted(owner[by_word], np.arange(len(words) + 1)) * 4).tolist(), ids[by_word].astype(np.int32).tobytes()
        return [alone.get(i) or data[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def compile_lexicon(entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> np.ndarray:
    """The minimal acyclic transducer of (word, ids) entries, given in the order of their words, as one array of 32-bit numbers.

    Layout: the numbers of transitions and words and the first state; then for each transition, in ascending order, state * 256 + byte, the next state
    and what it adds to the word's number; the states in which words end; where each word's ids begin; all ids.
    """
    known: dict[tuple, int] = {}
    targets: list[tuple] = []  # by state: (whether a word ends, its transitions)
    counts: list[int] = []  # by state: words that end there or further on

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(targets)
            targets.append(key)
            counts.append(node[0] + sum(counts[state] for _, state in node[1]))
        return known[key]

    path, last, starts, ids = [[False, []]], b"", [0], []

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word, own in entries:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(common)
        path += [[False, []] for _ in word[common:]]
        path[-1][0], last = True, word
        ids += own
        starts.append(len(ids))
    close(0)
    first = settle(path[0])
    rows = []
    for state, (ends, transitions) in enumerate(targets):
        passed = int(ends)
        for byte, target in transitions:
            rows.append((state * 256 + byte, target, passed))
            passed += counts[target]
    finals = [state for state, (ends, _) in enumerate(targets) if ends]
    table = np.array(sorted(rows), np.int32).reshape(-1, 3)
    return np.concatenate([[len(rows), len(starts) - 1, first, len(finals)], table.T.ravel(), finals, starts, ids]).astype(np.int32)


class Lexicon:
    """Looks up many words at once in a compiled transducer."""

    def __init__(self, data: np.ndarray):
        n, words, self.first, finals = data[:4].tolist()
        self.key, self.target, self.skip = (data[4 + k * n : 4 + (k + 1) * n] for k in range(3))
        self.final = data[4 + 3 * n : 4 + 3 * n + finals]
        self.start = data[4 + 3 * n + finals : 5 + 3 * n + finals + words]
        self.ids = data[5 + 3 * n + finals + words :]

    def lookup(self, words: list[bytes]) -> list[tuple[int, ...] | None]:
        """The ids of each word, or None for one that isn't in the lexicon."""
        found: list[tuple[int, ...] | None] = [None] * len(words)
        if not len(self.key) or not words:
            return found
        lengths = np.array([len(w) for w in words])
        letters, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.first, np.int64), np.zeros(len(words), np.int64)
        live = np.arange(len(words))
        for depth in range(int(lengths.max()) + 1):
            done = live[lengths[live] == depth]
            done = done[np.isin(state[done], self.final)]
            for i, k in zip(done.tolist(), number[done].tolist()):
                found[i] = tuple(self.ids[self.start[k] : self.start[k + 1]].tolist())
            live = live[lengths[live] > depth]
            if not len(live):
                break
            wanted = state[live] * 256 + letters[starts[live] + depth]
            at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            hit = self.key[at] == wanted
            live, at = live[hit], at[hit]
            number[live] += self.skip[at]
            state[live] = self.target[at]
        return found


def frequent_words(documents: DataFrame, definition: str, limit: int, path: str) -> list[str]:
    """The most frequent words of all documents, ``limit`` at most; tasks add up what they count before it is shuffled.

    The counts are kept at ``path``. How many words have which level of counts tells from which level on they fit the limit, so no others are
    collected. Words that occur once, or are longer than ``LONGEST_WORD``, are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, seen = WordRules(definition), Counter()

        def table() -> pa.RecordBatch:
            words, times, n = Counter(), iter(seen.values()), 0
            for word in rules.words("\n" + "\n".join(seen) if seen else ""):
                if word == "\n":
                    n = next(times)
                else:
                    words[word] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update((text.as_py() or "").replace("\n", " ").split(" "))
                if len(seen) > REMEMBERED:
                    yield table()
        yield table()

    words = documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # Sixteen levels for each doubling; the counts below 16 have levels of their own.
    level = F.floor(F.log2("n") * 16)
    words.where((F.col("n") > 1) & (F.length("word") <= LONGEST_WORD)).withColumn("level", level).write.parquet(path)
    words = documents.sparkSession.read.parquet(path)
    least, total = None, 0
    for row in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return [] if least is None else [r["word"] for r in words.where(F.col("level") >= least).select("word").collect()]


def share_lexicon(spark: SparkSession, documents: DataFrame, definition: str, words: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of the documents' most frequent words and give every executor its file; returns the file's name."""
    rules, folder = WordRules(definition), run_folder(spark, "bpe")
    frequent = frequent_words(documents, definition, words, f"{folder}/words")
    entries = sorted((word.encode(), tuple(array("i", ids))) for word, ids in zip(frequent, rules.merged_together(frequent)))
    file, name = io.BytesIO(), f"lexicon-{new_id()}.npy"
    np.save(file, compile_lexicon(entries))
    path = f"{folder}/{name}"
    write_bytes(spark, path, file.getvalue())
    spark.sparkContext.addFile(path)
    return name


class Encoder:
    """Encodes columns of texts; it looks new words up in the lexicon and remembers the ids of the words it has seen."""

    def __init__(self, rules: WordRules, lexicon: Lexicon):
        self.rules, self.lexicon, self.words = rules, lexicon, {}

    def learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        self.words["\n"] = RUN_END
        new = list(words - self.words.keys())
        found = self.lexicon.lookup([word.encode() for word in new])
        others = [word for word, own in zip(new, found) if own is None]
        self.words.update((word, array("i", own).tobytes()) for word, own in zip(new, found) if own is not None)
        self.words.update(zip(others, self.rules.merged_together(others)))

    def encode_runs(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it those of each run start and end."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), "\n")[0].as_py()
        split = [*self.rules.words(joined), "\n"]
        self.learn(set(split))
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, split)), np.int32)
        ends = np.flatnonzero(ids == -1)
        return ids, np.concatenate([[0], ends[:-1] + 1]), ends

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text. No word reaches beyond a space or new line, so each distinct run between them is encoded once."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        distinct = split.flatten().dictionary_encode()
        ids, starts, ends = self.encode_runs(distinct.dictionary)
        which = distinct.indices.to_numpy()
        sizes = (ends - starts)[which]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        values = ids[np.arange(bounds[-1]) + np.repeat(starts[which] - bounds[:-1], sizes)]
        offsets = split.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(bounds[offsets - offsets[0]], pa.int32()), pa.array(values))


class Decoder:
    """Turns lists of ids into texts: the tokens as the vocabulary writes them, with a space between."""

    def __init__(self, rules: WordRules):
        names = {i: token for token, i in [*rules.vocabulary.items(), *rules.special.items()]}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)])

    def decode(self, ids: pa.Array) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def encode(text: Column | str, definition: str, lexicon: str) -> Column:
    """A struct column: the ids of each text, as the tokenizer gives them without special tokens added, and the text they decode to."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = WordRules(definition)
        encoder, decoder = Encoder(rules, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r"))), Decoder(rules)

        def both(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays([ids, decoder.decode(ids)], ["ids", "decoded"])

        for texts in batches:
            yield by_pieces(both, texts)

    return coded(text)


def encoded(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids and decoded text for every row; ``tokenizer`` is the JSON file, by default word_bpe_49k.json of the tokenizers' folder."""
    with open(tokenizer or f"{tokenizer_folder()}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    lexicon = share_lexicon(spark, documents, definition)
    return documents.select("doc_id", encode("text", definition, lexicon).alias("c")).select("doc_id", "c.ids", "c.decoded")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of its ids, and digests of the ids and of the text that they decode to."""
    rows = encoded(spark, load(spark, data_dir, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
