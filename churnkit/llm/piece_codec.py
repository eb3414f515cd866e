"""SentencePiece BPE encoding and decoding with numpy arrays.

The words of many texts lie in one flat array of symbols. In each round every
word merges its best-ranked pair at all its places, from the left, up to the
first merge that brings about a better-ranked pair. The array is compacted
after the round, and words without a pair left drop out. The result equals the
sentencepiece library's for models of the BPE type.
"""

from __future__ import annotations

import functools
import re

import numpy as np

from churnkit.llm.tokenizing import WordMemo

SPACE = "▁"
_NONE = np.iinfo(np.int64).max


class PieceCodec:
    """Encodes and decodes as ``SentencePieceProcessor`` does for one BPE model."""

    def __init__(self, path: str, memo_words: int = 500_000) -> None:
        import sentencepiece

        # The library reads the model file; encoding and decoding are ours.
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.begin, self.end, self._unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self._bytes = {int(self.pieces[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        self._byte_of = {i: b for b, i in self._bytes.items()}
        normal = [i for i in range(n)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {self.pieces[i]: i for i in normal}
        self._char_ids = {p: i for p, i in ids.items() if len(p) == 1}

        # Every cut of a piece into two known pieces, or known characters, is a
        # pair that merges; pairs rank by score, best first.
        scores = np.array([model.get_score(i) for i in range(n)])
        distinct, place = np.unique(-scores, return_inverse=True)
        self._n = n
        known = set(ids)
        # A character that is part of a longer piece need not be a piece itself.
        extra = sorted({c for p in ids for c in p} - known)
        self._symbols = self._char_ids | {c: n + k for k, c in enumerate(extra)}
        symbol = {**ids, **self._symbols}
        self._width = n + len(extra) + 1
        pairs = [(symbol[p[:k]] * self._width + symbol[p[k:]], i)
                 for p, i in ids.items() if len(p) > 1
                 for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol]
        table = np.array(sorted(pairs), "i8").reshape(-1, 2)
        self._keys, self._merged = table[:, 0], table[:, 1]
        self._ranks = place.reshape(-1)[self._merged].astype("i8")
        self._memo = WordMemo(memo_words, self._encode_words)
        self._after_runs = WordMemo(memo_words // 10, self._encode_words)
        self._shown = ["" if model.is_control(i) else " ⁇ " if i == self._unknown
                       else chr(self._byte_of[i]) if self._byte_of.get(i, 128) < 128 else p
                       for i, p in enumerate(self.pieces)]
        self._is_part = np.array([self._byte_of.get(i, 0) >= 128 for i in range(n)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text between the begin and the end id."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        plain, runs = {}, {}
        for i, t in enumerate(texts):
            if not t:
                continue
            if "  " in t or t[0] == " " or SPACE in t:
                runs[i] = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + t.replace(" ", SPACE))
            else:
                plain[i] = t.split(" ")
        out = [begin + end] * len(texts)
        for memo, split, prefix in ((self._memo, plain, SPACE), (self._after_runs, runs, "")):
            known = memo.learn(split.values(), prefix)
            for i, words in split.items():
                out[i] = b"".join([begin, *map(known.__getitem__, words), end])
        return [np.frombuffer(ids, "<u4") for ids in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; byte pieces that are no valid UTF-8 give U+FFFD each."""
        shown = self._shown
        if not self._is_part[ids].any():
            text = "".join(map(shown.__getitem__, ids.tolist()))
        else:
            out: list[str] = []
            held = bytearray()
            for i in ids.tolist():
                if self._byte_of.get(i, 0) >= 128:
                    held.append(self._byte_of[i])
                    continue
                out += [_from_bytes(bytes(held)), shown[i]]
                held.clear()
            text = "".join([*out, _from_bytes(bytes(held))])
        return text.removeprefix(SPACE).replace(SPACE, " ")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, merged together round by round."""
        lengths = np.array([len(w) for w in words], "i8")
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        chars, inverse = np.unique(codes, return_inverse=True)
        symbols = np.array([self._symbols.get(chr(c), self._width - 1) for c in chars.tolist()], "i8")[inverse]
        word = np.repeat(np.arange(len(words)), lengths)
        done_word, done_symbol, done_code = [], [], []
        code = codes.astype("i8")
        rank, merged = np.full(len(symbols), _NONE), np.zeros(len(symbols), "i8")
        changed = np.arange(len(symbols))
        while len(symbols):
            same = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            same = same[word[same] == word[same + 1]]
            rank[changed] = _NONE
            rank[same], merged[same] = self._pair(symbols[same], symbols[same + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            best_here = np.repeat(best, np.diff(np.r_[starts, len(word)]))
            over = best_here == _NONE
            if over.any():
                done_word.append(word[over])
                done_symbol.append(symbols[over])
                done_code.append(code[over])
                live = ~over
                symbols, word, code = symbols[live], word[live], code[live]
                rank, merged, best_here = rank[live], merged[live], best_here[live]
                if not len(symbols):
                    break
            at = self._merge_places(symbols, word, rank, merged, best_here)
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, code, rank, merged = (x[keep] for x in (symbols, word, code, rank, merged))
            changed = at - np.arange(len(at))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
        word, symbols, code = (np.concatenate(x) if x else np.zeros(0, "i8")
                               for x in (done_word, done_symbol, done_code))
        order = np.argsort(word, kind="stable")
        word, symbols, code = word[order], symbols[order], code[order]
        ends = np.searchsorted(word, np.arange(len(words) + 1))
        data = symbols.astype("<u4").tobytes()
        out = [data[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        # Characters without a piece of their own are spelt in byte pieces.
        for k in np.unique(word[symbols >= self._n]).tolist():
            ids: list[int] = []
            for s, c in zip(symbols[ends[k]:ends[k + 1]].tolist(), code[ends[k]:ends[k + 1]].tolist()):
                ids += [s] if s < self._n else self._spelt(chr(c))
            out[k] = np.array(ids, "<u4").tobytes()
        return out

    def _spelt(self, char: str) -> list[int]:
        return [self._bytes[b] for b in char.encode("utf-8")] if self._bytes else [self._unknown]

    def _merge_places(self, symbols, word, rank, merged, best_here) -> np.ndarray:
        """Where this round merges: in each word the best pair's places from the
        left, without overlaps, up to the first that a better pair follows."""
        at = np.flatnonzero(rank == best_here)
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if first.all():
            return at
        # In a row of overlapping places every other one merges.
        opens = np.r_[True, at[1:] != at[:-1] + 1]
        row = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        at = at[(np.arange(len(at)) - row) % 2 == 0]
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        new, best = merged[at], best_here[at]
        left, right = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        beside = np.r_[False, at[1:] == at[:-1] + 2]
        before = np.where(beside, np.r_[0, new[:-1]], symbols[left])
        better = ((self._pair(before, new)[0] < best) & (word[left] == word[at]) & (at > 0)) \
            | ((self._pair(new, symbols[right])[0] < best) & (word[right] == word[at]) & (at + 2 < len(symbols)))
        # Keep a place if no earlier one of its word brings about a better pair.
        earlier = np.cumsum(better) - better
        return at[earlier == earlier[np.flatnonzero(first)[np.cumsum(first) - 1]]]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; pairs that don't merge rank last."""
        if not len(self._keys):
            return np.full(len(left), _NONE), left
        keys = left * self._width + right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[found] == keys, self._ranks[found], _NONE), self._merged[found]


def _from_bytes(held: bytes) -> str:
    """Valid UTF-8 as text; each byte outside it as one replacement character."""
    try:
        return held.decode("utf-8")
    except UnicodeDecodeError:
        return held.decode("utf-8", "surrogateescape").translate(
            {0xDC80 + k: 0xFFFD for k in range(128)})


@functools.lru_cache(maxsize=4)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for a model file, kept between tasks."""
    return PieceCodec(path)
