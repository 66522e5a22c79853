"""Clean documents line by line, then reject those that lost too much.

Every line is judged on its own: its punctuation (symbols in place of words,
shouting), navigation (entries between bars or arrows, up to three words without
digits or an end) and boilerplate (one licence, consent or sign-up phrase in 40 words).  Failing lines are
removed, and a document is rejected when less than `min_kept` of its words
remain.  Documents that are short or repeat themselves fail beforehand.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlake.llm import kernels as K

SYMBOLS = b"#*$%&|<>"
BLANK = b" \t\n\r\x0b\x0c"
NAVIGATION = re.compile(r"\s[|>»›·•]\s")
ENTRY = re.compile(r"[^\W\d_]['’\w\s&-]*")
DIGIT = re.compile(r"\d")
BOILERPLATE = re.compile(
    r"licensed under|all rights reserved|copyright (?:\(c\)|©|\d)|©|terms of (?:use|service)|privacy policy"
    r"|(?:use|uses|using|accept|allow|reject|manage|enable)(?: all| our| of)? cookies|cookie (?:policy|settings|notice|consent)"
    r"|subscribe to (?:our|the|this)|sign up (?:for|to|now|today)|click here|(?:enable|requires?|turn on) javascript"
    r"|permission is hereby granted|without warrant", re.I)


def line_fault(line: str, words: int) -> str | None:
    """The first rule that a line with `words` words breaks, or None."""
    symbols = len(line) - len(line.translate(_NO_SYMBOLS))
    if symbols > words:
        return "punctuation"
    if words >= 5 and line.count("!") > words // 2:
        return "punctuation"
    if len(NAVIGATION.findall(line)) * 3 > words:
        return "navigation"
    if words <= 3 and ENTRY.fullmatch(line.strip()) and not DIGIT.search(line):
        return "navigation"
    if len(BOILERPLATE.findall(line)) * 40 >= words:
        return "boilerplate"
    return None


_NO_SYMBOLS = {c: None for c in SYMBOLS}


def repeated_words(column: pa.Array, width: int = 8) -> np.ndarray:
    """Words of each text inside windows of `width` words that it holds twice or more."""
    out = []
    for _, data, bounds in K.chunks(*K.text_buffer(column)):
        starts, ends, first = K.word_spans(data, bounds)
        words = K.run_hashes(data, starts, ends)
        at, text = K.window_starts(first, width)
        h = K.mix(K.run_hashes(words, at, at + width, K.BASES[1]) + K.mix(text.astype(np.uint64)))
        order = np.argsort(h)
        same = h[order[1:]] == h[order[:-1]]
        again = np.zeros(len(h), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        inside = K.covered(len(words), at[again], at[again] + width)
        total = np.concatenate([[0], np.cumsum(inside)])
        out.append(total[first[1:]] - total[first[:-1]])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def clean_lines(documents: DataFrame, min_words: int = 20, max_repeated: float = 0.3, min_kept: float = 0.5,
                with_text: bool = True) -> DataFrame:
    """Quality figures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_bad_lines, n_bad_words and, unless
    `with_text` is false, clean_text (the lines that passed).  Words are runs
    of characters other than ASCII white space.  A missing or empty text has
    none and fails; repeated rows are judged alike; other columns are ignored.
    """
    def judge(batches):
        for batch in batches:
            rows = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_bad_lines", "n_bad_words")}
            clean = []
            for text in batch.column(1):
                text = text.as_py() or ""
                data = text.encode()
                seen: set[str] = set()
                total = repeated = bad = bad_words = 0
                passed = []
                for line in text.split("\n"):
                    n = len(line.encode().split())
                    if n:
                        total += n
                        repeated += line in seen
                        seen.add(line)
                        if line_fault(line, n):
                            bad += 1
                            bad_words += n
                            continue
                    passed.append(line)
                blanks = len(data) - len(data.translate(None, BLANK))
                for k, v in zip(rows, (total, len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)), repeated,
                                       bad, bad_words)):
                    rows[k].append(v)
                clean.append("\n".join(passed) if with_text else "")
            out = {k: np.array(v, np.int64) for k, v in rows.items()}
            out["n_repeat_words"] = repeated_words(batch.column(1)).astype(np.int64)
            n = out["n_words"]
            failed = (n < min_words) | (100 * out["n_repeat_words"] > round(100 * max_repeated) * n)
            kept = ~failed & (n - out["n_bad_words"] >= min_kept * n)
            columns = {"doc_id": batch.column(0)} | {k: pa.array(out[k]) for k in COLUMNS}
            columns |= {"base_failed": pa.array(failed), "kept": pa.array(kept),
                        "n_bad_lines": pa.array(out["n_bad_lines"]), "n_bad_words": pa.array(out["n_bad_words"])}
            if with_text:
                columns["clean_text"] = pa.array(clean, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    figures = ", ".join(f"{k} long" for k in COLUMNS)
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {figures}, base_failed boolean, kept boolean, n_bad_lines long, n_bad_words long"
        + ", clean_text string" * with_text)


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
