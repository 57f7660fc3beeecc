"""Every operator on small made-up rows: known answers, NULLs, repeats, ties, empty tables, extra columns."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerloom.llm import queries, reply_trees, suffix_dedup, warc
from ledgerloom.llm.compression_bands import compressible_documents, compression_quality
from ledgerloom.llm.decontamination import benchmark_passages
from ledgerloom.llm.lattice_lm import Pieces, score_texts
from ledgerloom.llm.line_runs import without_repeated_runs
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.secrets import KINDS, PATTERNS, find_secrets
from ledgerloom.llm.source_mixing import mix_sources, repeat_documents
from ledgerloom.llm.warc import read_archives, resolved_headers, write_archives

SCHEMA = "doc_id long, text string, source string, size long, label string, runs int"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(seed: int, words: int) -> list[str]:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices(LETTERS, k=draw.randint(2, 9))) for _ in range(words)]


def documents(spark, texts: dict, source="s"):
    """A documents table whose extra columns have names that operators use inside."""
    return spark.createDataFrame([(i, t, source, 1, "x", 2) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_link_by_full_sets(spark, empty):
    base = prose(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    far = base[:100] + prose(2, 100)
    texts = {5: " ".join(base), 3: " ".join(near).upper(), 9: " ".join(far), 7: None, 8: "", 1: "two words", 2: "Two  words"}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == {
        5: (196, 3, False), 3: (196, 3, True), 9: (196, 9, True), 7: (0, 7, True), 8: (0, 8, True), 1: (1, 1, True), 2: (1, 1, False),
    }
    assert near_duplicate_groups(empty).count() == 0


def test_near_duplicates_in_a_crowd_link_through_their_original(spark):
    draw, original = random.Random(8), prose(8, 204)

    def copy(k: int, sites: range, edits: int) -> str:
        """A copy in which each edit changes five shingles."""
        words = list(original)
        for at in draw.sample(sites, edits):
            words[at] = f"edit{k}x{at}"
        return " ".join(words)

    # Copies with three edits reach 85% with the original only; the others crowd around it.
    texts = {0: " ".join(original)} | {k: copy(k, range(5, 100, 6), 2) for k in range(1, 601)}
    texts |= {k: copy(k, range(101, 199, 6), 3) for k in range(1000, 1040)}
    found = near_duplicate_groups(documents(spark, texts))
    assert found.where("component_id = 0").count() == len(texts) and found.where("kept").count() == 1


def test_quality_counts_and_verdicts(spark, empty):
    good = " ".join(prose(3, 300))
    texts = {1: good, 2: "same words again and again here now " * 60, 3: None, 4: "a # b\na # b\n\n"}
    rows = {r["doc_id"]: r for r in compression_quality(documents(spark, texts)).collect()}
    assert rows[1]["kept"] and not rows[2]["kept"] and not rows[3]["kept"]
    assert (rows[4]["n_words"], rows[4]["word_chars"], rows[4]["n_symbols"], rows[4]["n_dup_lines"]) == (6, 6, 2, 1)
    assert rows[2]["n_repeat_words"] == 420 and rows[2]["base_failed"]
    kept = compressible_documents(documents(spark, texts)).collect()
    assert [r["doc_id"] for r in kept] == [1] and kept[0]["label"] == "x"
    assert compression_quality(empty).count() == compressible_documents(empty).count() == 0


def test_quality_sees_junk_in_a_part_of_a_text(spark):
    # Made-up prose from few words, and random characters.
    draw, words = random.Random(9), prose(9, 600)
    good = " ".join(draw.choices(words, k=3000))
    junk = lambda n: "".join(chr(draw.randint(33, 126)) for _ in range(n))
    texts = {1: good[:8100], 2: good[:4096] + junk(4090), 3: good[:6500] + junk(1600), 4: good[:12000] + junk(3000), 5: good[:15000]}
    assert {r["doc_id"] for r in compression_quality(documents(spark, texts)).where("kept").collect()} == {1, 5}


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * 10, s, 1, "x", 2) for i, s in enumerate(["a"] * 300 + ["b"] * 30 + [None] * 300)] + [(999, None, "a", 1, "x", 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table).collect()
    targets = {r["source_size"]: r["target"] for r in mixed if r["size"] and r["doc_id"] >= 300}
    # Weights 5, 2, 1 of 6300 words; b stops at three times its 300 and the rest goes to the others by weight.
    assert targets == pytest.approx({300: 900.0, 3000: 900.0})
    taken = collections.Counter()
    for r in mixed:
        taken[r["doc_id"] // 30 if 300 <= r["doc_id"] < 330 else r["doc_id"] < 300] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert taken[True] == pytest.approx(4500, rel=0.05)
    assert sorted(mixed) == sorted(mix_sources(table).collect())
    assert repeat_documents(table).count() == sum(r["copies"] for r in mixed)
    assert mix_sources(empty).count() == repeat_documents(empty).count() == 0


def test_mix_meets_the_target_of_an_uneven_source(spark):
    """One text holds a quarter of its source, so most draws miss the target by far."""
    rows = [(k, "w " * (5000 if k == 0 else 100 + k), "a") for k in range(120)] + [(1000 + k, "w " * 90, "b") for k in range(50)]
    rows += [(2000 + k, "w " * 300, "c") for k in range(200)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 9.0, 9.0))
    for r in mixed.groupBy("target").agg({"taken": "sum"}).collect():
        assert r["sum(taken)"] == pytest.approx(r["target"], rel=0.02)


def test_archives_hold_each_payload_once(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(3, "u", page, 1), (1, None, page, 1), (2, "a\nb", "short", 1), (4, "u", "short", 1), (5, "u", None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    write_archives(pages, str(tmp_path / "warc"))
    found = {r["page_id"]: r for r in resolved_headers(read_archives(spark, str(tmp_path / "warc"))).collect()}
    size, digest = len(page.encode()), hashlib.sha256(page.encode()).hexdigest()
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None),
    }
    assert all((found[k]["payload_bytes"], found[k]["payload_digest"]) == (size, digest) for k in (1, 3))
    assert found[5]["payload_bytes"] == 0


def test_archives_of_large_pages_and_of_none(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", ((0, 5000), (1000, 2), (5000, 1)))
    sizes = [10, 999, 1000, 1001, 1002, 4999, 5000, 5001, 9000]
    pages = spark.createDataFrame([(k, "u", chr(97 + k) * n) for k, n in enumerate(sizes)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "large"))
    assert {r["page_id"]: len(r["payload"]) for r in read_archives(spark, str(tmp_path / "large")).collect()} == dict(enumerate(sizes))
    assert len(list((tmp_path / "large").glob("part-*"))) == 1 + 2 + 3
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_reply_trees_choose_the_best_branch(spark):
    # Made-up messages: two answers to one question, one of them rated higher.
    rows = [("t", "q", None, "user", "Why?", 1.0), ("t", "a", "q", "assistant", "No </s> \\ idea", 0.1),
            ("t", "b", "q", "assistant", "Because <|end|>", 0.9), ("t", "c", "b", None, None, None), ("u", "z", None, "user", "", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id string, node_id string, parent_id string, role string, text string, score double")
    best = {r["tree_id"]: r for r in reply_trees.best_conversations(messages).collect()}
    assert reply_trees.parse_turns(best["t"]["formatted"]) == [("user", "Why?"), ("assistant", "Because <|end|>"), ("", "")]
    spans = [best["t"]["formatted"][s["start"] : s["end"]] for s in best["t"]["loss_spans"]]
    assert [reply_trees.unescape(s) for s in spans] == ["Because <|end|>"] and best["u"]["loss_spans"] == []
    both = {r["leaf"] for r in reply_trees.best_conversations(messages, branches=2).collect()}
    assert both == {"a", "c", "z"}
    assert reply_trees.best_conversations(messages.limit(0)).count() == 0


def test_benchmark_items_are_found_with_edits(spark, empty):
    item = prose(4, 30)
    edited = item[:15] + ["other"] + item[16:]
    around = lambda words, seed: " ".join(prose(seed, 40) + words + prose(seed + 1, 40))
    texts = {1: around(item, 10), 2: around(edited, 20), 3: around([], 30), 4: None, 5: " ".join(item)}
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "Two words"), (10, " ")], "item_id long, text string")
    texts[6] = "just two WORDS here, two other words there"
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 1, (5, 7): 0, (6, 9): 0}
    assert benchmark_passages(empty, benchmark).count() == benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_with_an_edited_beginning(spark):
    items = {k: prose(100 + k, n) for k, n in enumerate((10, 20, 40, 59, 200))}
    texts = {}
    for k, words in items.items():
        few = len(words) // 10
        texts[k] = " ".join(prose(500 + k, 30) + ["edited"] * few + words[few:] + prose(600 + k, 30))
        texts[10 + k] = " ".join(words[2 * few :])
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start_word"], r["edits"]) for r in benchmark_passages(documents(spark, texts), benchmark).collect()}
    few = {k: len(words) // 10 for k, words in items.items()}
    assert found == {(k, k): (30, n) for k, n in few.items()} | {(10 + k, k): (0, 2 * n) for k, n in few.items()}


@pytest.mark.parametrize("words", [8, 10, 15, 40, 200])
def test_benchmark_recall_at_the_edit_limit(spark, words):
    """A fifth of each item is changed, left out or added to; at least nine in ten are found, with the fewest edits."""
    draw = random.Random(words)
    items, texts = {k: prose(100 + k, words) for k in range(150)}, {}
    for k, item in items.items():
        edited = list(item)
        for at in sorted(draw.sample(range(words), words // 5), reverse=True):
            edited[at : at + 1] = draw.choice([["edited"], [], [edited[at], "edited"]])
        texts[k] = " ".join(prose(500 + k, 30) + edited + prose(900 + k, 30))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_passages(documents(spark, texts), benchmark).collect()}
    close = {}
    for k, item in items.items():
        # Word edits between the item and any passage, cell by cell.
        row = [0] * (len(texts[k].split()) + 1)
        for i, word in enumerate(item, 1):
            last, row = row, [i]
            for j, other in enumerate(texts[k].split(), 1):
                row.append(min(last[j - 1] + (word != other), last[j] + 1, row[-1] + 1))
        close[k, k] = min(row)
    assert found.items() <= close.items() and len(found) >= 0.9 * len(items)


def test_secrets_by_pattern_and_by_letters(spark, empty):
    # Made-up credentials.
    key, drawn = "AKIA" + "Z7Q2" * 5, "q9ZxT3vLk8WpR2mYb7NcJ4hGs6"
    plain = " ".join(prose(6, 50))
    texts = {1: f'é password = "hunter22" {key} x', 2: f"{plain} {drawn}", 3: None, 4: "token: abc internationalization_of_words"}
    trained = {100 + k: f"{' '.join(prose(k, 30))} secret={''.join(random.Random(k).choices(LETTERS + LETTERS.upper() + '0123456789', k=40))}" for k in range(60)}
    found = {r["doc_id"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["found"]] for r in find_secrets(documents(spark, texts | trained)).collect()}
    assert found[1] == [("assign", 2, 22), ("access", 24, 48)]
    assert found[2] == [("random", len(plain) + 1, len(plain) + 1 + len(drawn))]
    assert found[3] == found[4] == []
    assert find_secrets(empty).count() == 0


def test_secrets_equal_plain_patterns_in_a_text_of_very_many(spark):
    # Made-up hex strings and passwords.
    draw = random.Random(9)
    text = " ".join(f"{draw.getrandbits(120):030x}" if k % 3 else f"password={draw.getrandbits(60)}" for k in range(40_000))
    expected = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        expected += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    found = find_secrets(documents(spark, {1: text})).first()["found"]
    assert [tuple(s) for s in found if s["kind"] < len(PATTERNS)] == sorted(expected)


def test_lattice_scores(spark, empty):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = os.path.join(folder, "piece_bpe_32k.model")
    rows = [(k, "the house and the garden", False, 1) for k in range(50)] + [(90, "The garden", True, 1), (91, "xqzv gzkqj", True, 1), (92, None, True, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, word int")
    found = {r["doc_id"]: r for r in score_texts(table, vocabulary).collect()}
    assert found[90]["train_tokens"] == 300 and found[90]["n_known"] == 3 and found[91]["n_known"] == 1
    assert found[91]["score"] < found[90]["score"] < found[92]["score"] < 0
    # Without a table of common words every word takes the join.
    joined = {r["doc_id"]: r for r in score_texts(table, vocabulary, head_words=0).collect()}
    assert all(joined[k]["score"] == pytest.approx(found[k]["score"]) for k in found)
    assert score_texts(table.limit(0), vocabulary).count() == 0


def test_long_words_are_scored_over_all_segmentations():
    pieces = {b" ": 0.1, b"a": 0.2, b"b": 0.2, b"ab": 0.3, b"bab": 0.2}
    word = b"ab" * 400
    chances = [1.0]  # of the first so many bytes, scaled to stay in range
    text, scale = b" " + word, 3.0
    for end in range(1, len(text) + 1):
        chances.append(sum(chances[end - len(k)] * v * scale ** len(k) for k, v in pieces.items() if text[:end].endswith(k)))
    log_p, counts = Pieces(list(pieces), np.log(list(pieces.values()))).score([word, b"ab"], np.ones(2))
    assert log_p[0] == pytest.approx(np.log(chances[-1]) - len(text) * np.log(scale))
    assert log_p[1] == pytest.approx(np.log(0.1 * (0.2 * 0.2 + 0.3)))
    lengths = Pieces(list(pieces), np.array([len(k) for k in pieces])).log_p  # in the order of the counts
    assert (counts * lengths).sum() == pytest.approx(len(text) + 3)


def test_repeated_line_runs_leave_the_first_copy(spark, empty):
    run = [" ".join(prose(k, 20)) for k in range(40, 44)]
    texts = {1: "\n".join(["head", *run, "tail"]), 2: "\n".join(["other", *run]), 3: "\n".join(run[:2]), 4: None, 5: "head"}
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_runs(documents(spark, texts)).collect()}
    assert found == {1: (texts[1], 0), 2: ("other", 4), 3: (texts[3], 0), 4: (None, 0), 5: ("head", 0)}
    assert without_repeated_runs(empty).count() == 0


def test_whole_copies_lose_their_short_last_lines(spark):
    lines = [" ".join(prose(50 + k, n)) for k, n in enumerate((60, 30, 5))]
    text = "\n".join(lines)
    texts = {1: text, 2: text, 3: f"{text}\n", 4: f"own\n{text}\nown end", 5: "\n".join(lines[1:])}
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_runs(documents(spark, texts)).collect()}
    assert found == {1: (text, 0), 2: ("", 3), 3: ("", 3), 4: ("own\nown end", 3), 5: (texts[5], 0)}


def test_line_runs_job_returns_every_document(spark, tmp_path):
    text = " ".join(prose(60, 60))
    documents(spark, {1: text, 2: text, 3: "own", 4: None}).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in queries.repeated_line_runs(spark, str(tmp_path)).collect()}
    assert found == {1: (text, 0), 2: ("", 1), 3: ("own", 0), 4: (None, 0)}


def test_repeated_rows_reach_the_mix_once(spark):
    table = documents(spark, {1: " ".join(prose(61, 60)), 2: " ".join(prose(62, 60))})
    left = corpus_pipeline.near_dedup(spark, table.unionByName(table.where("doc_id = 1")), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2] and left.columns == table.columns


def test_suffix_array_order():
    draw = np.random.default_rng(7)
    for size in (1, 2, 7, 40, 41, 60):
        text = draw.integers(97, 100, size).astype(np.uint8)
        assert list(suffix_dedup.suffix_array(text)) == sorted(range(size), key=lambda k: text[k:].tobytes())


@pytest.mark.parametrize("most", [1000, 2])
def test_repeated_strings_go_everywhere(spark, empty, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "MOST_STRETCHES", most)  # 2: the anchor's stretches are cut finer
    shared = " ".join(prose(8, 90))[:450]
    texts = {k: f"{' '.join(prose(200 + k, 60))}{k}é{shared}é{k}{' '.join(prose(300 + k, 60))}" for k in range(6)} | {10: "short", 11: None, 12: shared[:399]}
    found = {r["doc_id"]: r for r in suffix_dedup.without_repeated_strings(documents(spark, texts)).collect()}
    for k in range(6):
        # The letter beside the passage is the same too, the digit beyond it is not.
        assert found[k]["kept"].decode() == texts[k].replace(f"é{shared}é", "") and found[k]["n_spans"] == 1
    assert found[10]["n_removed"] == found[11]["n_bytes"] == found[12]["n_removed"] == 0
    assert suffix_dedup.without_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("most", [1000, 2])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, most):
    """Passages cut at many places, so that some strings recur only in part of an anchor's surroundings."""
    monkeypatch.setattr(suffix_dedup, "MOST_STRETCHES", most)
    length, draw = 60, random.Random(3)
    passages = [" ".join(prose(400 + k, 40)) for k in range(2)] + ["ab" * 90]
    texts = {}
    for k in range(40):
        parts = []
        for _ in range(3):
            passage = draw.choice(passages)
            start = draw.randrange(60)
            parts += [passage[start : start + draw.randint(50, 120)], " ".join(prose(draw.randrange(10**6), 5))]
        texts[k] = "".join(parts)
    times = collections.Counter(t[s : s + length] for t in texts.values() for s in range(len(t) - length + 1))
    found = {r["doc_id"]: r["kept"].decode() for r in suffix_dedup.without_repeated_strings(documents(spark, texts), length).collect()}
    for k, text in texts.items():
        gone = {at for s in range(len(text) - length + 1) if times[text[s : s + length]] > 1 for at in range(s, s + length)}
        assert found[k] == "".join(c for at, c in enumerate(text) if at not in gone)


def test_a_copied_text_is_one_run(spark):
    """However long copied text is, what goes to every task has one entry for it."""
    shared = " ".join(prose(9, 3000))
    texts = {1: f"1{shared}", 2: f"{shared}2", 3: f"{shared[:900]}3{shared[2000:3000]}"}
    runs = suffix_dedup.repeated_strings(documents(spark, texts))
    assert runs.where("doc_id = 1").count() > 10  # one for every anchor
    found = suffix_dedup._joined(runs, 400).collect()
    assert sorted((r["doc_id"], r["start"], r["stop"] + 400) for r in found) == [
        (1, 1, len(shared) + 1), (2, 0, len(shared)), (3, 0, 900), (3, 901, 1901),
    ]


def test_texts_left_go_out_in_small_batches():
    texts = ["a" * 700_000, None, "b" * 700_000, "short", "c" * 700_000]
    runs = [[{"start": 0, "stop": 99_600}], None, None, None, [{"start": 0, "stop": 0}, {"start": 1000, "stop": 1000}]]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts), pa.array(runs, kind)], ["doc_id", "text", "runs"])
    found = list(suffix_dedup._remove(400)(iter([batch])))
    assert max(b.nbytes for b in found) < 2**20
    rows = [(r["n_bytes"], r["n_removed"], r["n_spans"], len(r["kept"])) for b in found for r in b.to_pylist()]
    assert rows == [(700_000, 100_000, 1, 600_000), (0, 0, 0, 0), (700_000, 0, 0, 700_000), (5, 0, 0, 5), (700_000, 800, 2, 699_200)]


def test_a_text_of_very_many_copied_lines(spark):
    lines = [f"line number {k} of many" for k in range(100_000)]
    texts = {1: "\n".join(lines), 2: "\n".join(["own first line", *lines, "own last line"])}
    left = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_runs(documents(spark, texts)).collect()}
    assert left == {1: (texts[1], 0), 2: ("own first line\nown last line", 100_000)}
