"""Token totals across tokenizer versions against a plain count; line rules at every length."""

import os
from collections import Counter

import pytest

from reviewlake.llm import token_rollup
from reviewlake.llm.line_quality import clean_lines, line_fault

SCHEMA = "source string, lang string, old_text string, new_text string, old_tokenizer string, tokens string"


@pytest.fixture
def ranks(tmp_path):
    """Two small tokenizers: single bytes, and single bytes with 'ab' and 'abab'."""
    import base64

    files = []
    for name, more in (("bytes", []), ("pairs", [b"ab", b"abab"])):
        tokens = [bytes([i]) for i in range(256)] + more
        files.append(str(tmp_path / f"{name}.tiktoken"))
        with open(files[-1], "w") as f:
            f.writelines(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens))
    return files


def _plain(version, text):
    """Tokens of a text of single words made of 'ab' pairs."""
    pairs = text.count("ab")
    return len(text.encode()) if version == "bytes" else len(text) - 2 * pairs + pairs // 2 + pairs % 2


def test_old_text_leaves_the_version_that_counted_it(spark, tmp_path, ranks):
    first, second = ranks
    loaded = [("web", "en", "abab"), ("web", "en", "xyz"), ("web", None, "ab"), ("shop", "de", "")]
    changed = [("web", "en", "abab", None, "bytes"), ("web", "en", "xyz", "xyab", "bytes"), (None, "en", None, "ababab", None),
               ("shop", "de", None, None, None)]
    table = str(tmp_path / "totals")
    load = spark.createDataFrame([(s, la, None, t, None, "extra") for s, la, t in loaded], SCHEMA)
    change = spark.createDataFrame([(*row, "extra") for row in changed], SCHEMA)
    assert token_rollup.commit_batch(spark, table, "1", load, first)
    assert token_rollup.commit_batch(spark, table, "2", change, second, [first])
    assert not token_rollup.commit_batch(spark, table, "2", change, second, [first])
    assert token_rollup.commit_batch(spark, table, "3", change.limit(0), second)

    documents, tokens = Counter(), Counter()
    for source, lang, text in loaded:
        documents[source, lang, "bytes"] += 1
        tokens[source, lang, "bytes"] += _plain("bytes", text)
    for source, lang, old, new, version in changed:
        for text, of, sign in ((old, version or "pairs", -1), (new, "pairs", 1)):
            if text is not None:
                documents[source, lang, of] += sign
                tokens[source, lang, of] += sign * _plain(of, text)
    expected = {(*k, n, tokens[k]) for k, n in documents.items() if n or tokens[k]}
    assert set(map(tuple, token_rollup.totals(spark, table).collect())) == expected


def test_unknown_tokenizer_is_an_error(spark, tmp_path, ranks):
    change = spark.createDataFrame([("web", "en", "ab", None, "lost", "")], SCHEMA)
    with pytest.raises(Exception, match="no rank file for tokenizer lost"):
        token_rollup.commit_batch(spark, os.path.join(tmp_path, "t"), "1", change, ranks[0])


@pytest.mark.parametrize("line, fault", [
    ("Home", "navigation"), ("Read more", "navigation"), ("Home | Shop | Help", "navigation"), ("She left.", None),
    ("It costs 12", None), ("Bake the cookies for ten minutes until golden.", None), ("We use cookies on this site.", "boilerplate"),
    ("$$$ *** ###", "punctuation")])
def test_line_rules(line, fault):
    assert line_fault(line, len(line.split())) == fault


@pytest.mark.parametrize("times", [1, 2, 5])
def test_boilerplate_is_judged_by_its_share_at_every_length(times):
    dense = "all rights reserved " + "word " * 30
    thin = "all rights reserved " + "word " * 50
    assert line_fault(dense * times, 33 * times) == "boilerplate"
    assert line_fault(thin * times, 53 * times) is None


def test_symbols_and_repeated_lines_are_counted_as_stated(spark):
    texts = ["a # b\na # b\n\n\n a # b\n<x> & y|z", "", None, "$%*\r\n$%*\r\n", "one\n" * 40]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        expected[i] = (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
    assert {r["doc_id"]: (r["n_symbols"], r["n_dup_lines"]) for r in clean_lines(rows).collect()} == expected
