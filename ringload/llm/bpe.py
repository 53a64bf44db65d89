"""Byte-pair encoding by a token automaton, and decoding.

The automaton reads tokens. It starts as one that takes any bytes in any order
and is changed by one gadget for each merge, in order of rank. The gadget for
merging ``u`` and ``v`` into ``w`` gives ``w`` a copy of the state after ``v``,
removes the arc ``v`` from the state after ``u``, and adds an arc ``w`` wherever
there is an arc ``u``. In the end exactly the token sequences that the merges
produce have a path, and each text has one such sequence.

Copies share their arcs with the state they were made from. So the automaton
takes a few numbers per merge, where a full table of states by tokens would
take billions.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ringload.llm.parts import PartEncoder
from ringload.llm.text import held, map_texts, slices, text_array
from ringload.session import table_path

#: How byte-level tokenizers of this family split a text before encoding.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LONG_WORD = 64


def byte_alphabet() -> dict[str, int]:
    """The characters that tokenizer files write for bytes: visible ones stand for themselves, the others count up from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """The automaton of a list of merges. State ``t`` is the one after token ``t``."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        size = max(labels) + 1
        self.labels = labels
        #: The step that made a token, and the tokens it was made of; -1 for single bytes.
        self.born = np.full(size, -1, np.int64)
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self._removed: dict[tuple[int, int], int] = {}
        for step, (u, v, w) in enumerate(merges):
            # Merges whose parts never meet change nothing.
            if self._exists(u) and self._exists(v) and not self._exists(w) and self._arc(u, v, step):
                self._removed[u, v] = step
                self.born[w], self.left[w], self.right[w] = step, u, v
        self._size = size
        keys = np.array([u * size + v for u, v in self._removed] or [-1], np.int64)
        order = np.argsort(keys)
        self._keys, self._steps = keys[order], np.array([*self._removed.values()] or [0], np.int64)[order]
        self._compile_suffixes()

    def _exists(self, token: int) -> bool:
        return self.born[token] >= 0 or len(self.labels[token]) == 1

    def _arc(self, state: int, token: int, step: int) -> bool:
        """Whether the state had the arc before a step."""
        while True:
            if self._removed.get((state, token), step) < step:
                return False
            if self.born[state] < 0 and self.born[token] < 0:
                return True
            if self.born[token] >= self.born[state]:
                # The arc came with the token, after its gadget removed one.
                step, token = self.born[token] + 1, self.left[token]
            else:
                # The state is a copy, taken before its gadget removed an arc.
                step, state = self.born[state], self.right[state]

    def arcs(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each state has an arc for the token beside it; state -1 is the start, which has all."""
        found, open_ = np.ones(len(state), bool), np.flatnonzero(state >= 0)
        state, token = state[open_], token[open_]
        step = np.full(len(open_), np.iinfo(np.int64).max)
        while len(open_):
            key = state * self._size + token
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            gone = (self._keys[at] == key) & (self._steps[at] < step)
            found[open_[gone]] = False
            made_state, made_token = self.born[state], self.born[token]
            more = ~gone & ((made_state >= 0) | (made_token >= 0))
            open_, state, token, made_state, made_token = (x[more] for x in (open_, state, token, made_state, made_token))
            by_token = made_token >= made_state
            step = np.where(by_token, made_token + 1, made_state)
            state, token = np.where(by_token, state, self.right[state]), np.where(by_token, self.left[token], token)
        return found

    def _compile_suffixes(self) -> None:
        """A table that reads bytes and knows the longest token ending at each: prefixes of tokens, by next byte."""
        tokens = [t for t in self.labels if self._exists(t)]
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for token in tokens:
            node = 0
            for byte in self.labels[token]:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = token
        #: Prefixes that no token continues share the row of their longest suffix.
        self.row = np.zeros(len(children), np.int32)
        self.longest = np.array(ends, np.int64)
        self.shorter = np.full(self._size, -1, np.int64)
        rows = [np.zeros(256, np.int32)]
        fallback = np.zeros(len(children), np.int32)
        queue = [0]
        for node in queue:
            back = int(fallback[node])
            if node:
                if ends[node] < 0:
                    self.longest[node] = self.longest[back]
                else:
                    self.shorter[ends[node]] = self.longest[back]
            if not children[node]:
                self.row[node] = self.row[back]
                continue
            own = rows[self.row[back]].copy() if node else rows[0]
            for byte, child in children[node].items():
                fallback[child] = own[byte] if node else 0
                own[byte] = child
            if node:
                self.row[node] = len(rows)
                rows.append(own)
            queue.extend(children[node].values())
        self.next = np.stack(rows)
        self.length = np.zeros(self._size, np.int64)
        self.length[tokens] = [len(self.labels[t]) for t in tokens]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has.

        Every start of a word has one right sequence, so the last token of each
        is all that needs to be kept. It is the longest token there whose arc
        leaves the state where it begins. Words take each byte together.
        """
        data, length = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)
        first = np.r_[0, np.cumsum(length)[:-1]]
        last = np.full(len(data) + 1, -1, np.int64)
        for i in np.flatnonzero(length > _LONG_WORD):
            last[first[i] : first[i] + length[i]] = self._last_tokens(words[i])
        short = np.where(length > _LONG_WORD, 0, length)
        order = np.argsort(-short, kind="stable")
        waiting = -short[order]
        node = np.zeros(len(words), np.int32)
        for at in range(int(short.max(initial=0))):
            active = order[: np.searchsorted(waiting, -at)]
            node[active] = self.next[self.row[node[active]], data[first[active] + at]]
            token = self.longest[node[active]]
            place = first[active] + at
            open_ = np.arange(len(active))
            while len(open_):
                begin = at + 1 - self.length[token[open_]]
                state = np.where(begin > 0, last[place[open_] - self.length[token[open_]]], -1)
                open_ = open_[~self.arcs(state, token[open_])]
                token[open_] = self.shorter[token[open_]]
            last[place] = token
        # Back from the end of each word.
        ids, rank, word = [], [], np.flatnonzero(length)
        end, counts, step = first[word] + length[word], np.zeros(len(words), np.int64), 0
        owners = []
        while len(word):
            token = last[end - 1]
            ids.append(token)
            owners.append(word)
            rank.append(np.full(len(word), -step))
            counts[word] += 1
            end = end - self.length[token]
            left = end > first[word]
            word, end, step = word[left], end[left], step + 1
        if not ids:
            return np.zeros(0, np.uint32), counts
        ids, owners, rank = map(np.concatenate, (ids, owners, rank))
        return ids[np.lexsort((rank, owners))].astype(np.uint32), counts

    def _last_tokens(self, word: bytes) -> list[int]:
        """The last token of every start of one long word."""
        last: list[int] = []
        known: dict[tuple[int, int], bool] = {}
        longest, shorter, length = self.longest, self.shorter, self.length
        node, end = 0, np.iinfo(np.int64).max
        for at, byte in enumerate(word, 1):
            node = self.next[self.row[node], byte]
            token = int(longest[node])
            while at > length[token]:
                arc = last[at - int(length[token]) - 1], token
                if arc not in known:
                    known[arc] = self._arc(*arc, end)
                if known[arc]:
                    break
                token = int(shorter[token])
            last.append(token)
        return last


def _spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given spans of ``data``, end to end."""
    total = np.cumsum(lengths)
    return data[np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + lengths, lengths)]


class Tokens:
    """Encoding and decoding by a byte-level BPE tokenizer file (JSON), as its own library does it by default.

    Strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"]
        if model["type"] != "BPE" or split != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("not a byte-level BPE tokenizer without prefix spaces")
        if content["normalizer"] or model["ignore_merges"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in content["added_tokens"]):
            raise ValueError("tokenizers that change texts before encoding are not supported")
        byte, vocabulary = byte_alphabet(), model["vocab"]
        labels = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.automaton = TokenAutomaton(labels, [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in pairs])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._marks = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        labels = labels | {i: text.encode() for text, i in self.special.items()}
        size = max(labels) + 1
        self._label = np.frombuffer(b"".join(labels.get(i, b"") for i in range(size)), np.uint8)
        self._label_length = np.array([len(labels.get(i, b"")) for i in range(size)], np.int64)
        self._label_start = np.cumsum(self._label_length) - self._label_length
        self._parts = PartEncoder(self._learn)

    def _learn(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Split parts into words and run the automaton once over each distinct word."""
        words: dict[bytes, int] = {}
        used, counts = [], []
        for part in parts:
            found = [part] if part[1:].isalpha() and part[:1] in b" abcdefghijklmnopqrstuvwxyz" else [w.encode() for w in WORDS.findall(part.decode())]
            used.extend(words.setdefault(w, len(words)) for w in found)
            counts.append(len(found))
        ids, lengths = self.automaton.encode(list(words))
        starts, used = np.cumsum(lengths) - lengths, np.array(used, np.int64)
        total = np.r_[0, np.cumsum(lengths[used])]
        return _spans(ids, starts[used], lengths[used]), np.diff(total[np.r_[0, np.cumsum(counts)]])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and the bounds of the rows; null texts have none."""
        marked = np.zeros(len(column), bool)
        for text in self.special:
            marked |= pc.fill_null(pc.match_substring(column, text), False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._parts.encode(column)
        # Around special tokens a text is encoded piece by piece.
        pieces, row, special = [], [], []
        for i, text in enumerate(column.to_pylist()):
            at = 0
            for mark in self._marks.finditer(text or "") if marked[i] else ():
                pieces.append(text[at : mark.start()])
                row.append(i)
                special.append(self.special[mark.group()])
                at = mark.end()
            pieces.append((text or "")[at:])
            row.append(i)
            special.append(-1)
        ids, bounds = self._parts.encode(pa.array(pieces, pa.string()))
        special = np.array(special)
        ids = np.insert(ids, bounds[1:][special >= 0], special[special >= 0])
        counts = np.bincount(row, np.diff(bounds) + (special >= 0), len(column)).astype(np.int64)
        return ids, np.r_[0, np.cumsum(counts)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The labels of each row's tokens, joined; bytes that are no UTF-8 become replacement characters."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self._label_length)):
            raise ValueError("unknown token id")
        length = self._label_length[ids]
        data, edges = _spans(self._label, self._label_start[ids], length), np.r_[0, np.cumsum(length)][bounds]
        try:
            text = text_array(data, edges)
            text.validate(full=True)
            return text
        except pa.ArrowInvalid:
            return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != name]).add(name, kind)


def encode_texts(docs: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole ``text`` as an array column, which replaces one of the same name.

    ``tokenizer`` is a byte-level BPE tokenizer file that every executor can
    reach. Null and empty texts have no ids. All other columns and repeated
    rows stay as they are; an empty table gives an empty result. A text of any
    length is encoded whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, owner="tokens"):
            found, bounds = held("tokens", tokenizer, lambda: Tokens(tokenizer)).encode(batch.column("text"))
            kept = [i for i, name in enumerate(batch.schema.names) if name != ids]
            own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), own], [*(batch.schema.names[i] for i in kept), ids])

    return map_texts(docs, run, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def decode_tokens(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for, special tokens included.

    Null arrays and null ids stand for nothing, an unknown id is an error. A column named like ``text`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = held("tokens", tokenizer, lambda: Tokens(tokenizer))
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                lists = part.column(ids)
                row, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
                there = flat.is_valid()
                row, flat = row.filter(there).to_numpy(), flat.filter(there).to_numpy()
                decoded = tokens.decode(flat, np.searchsorted(row, np.arange(part.num_rows + 1)))
                kept = [i for i, name in enumerate(part.schema.names) if name != text]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), decoded], [*(part.schema.names[i] for i in kept), text])

    return map_texts(df, run, _with_column(df, text, T.StringType()))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the texts decoded from them; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, tokenizer).drop("text"), tokenizer)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
