"""Every operator on small documents made up here, compared with plain Python."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rainline.llm import (decontaminate, line_quality, mixing, personal_data, quality_rules, repeats, revisits, shards,
                          simhash, token_files)
from rainline.llm.words import word_count
from rainline.session import scratch_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size string, shard string, n_words string"


def made_up() -> list[tuple]:
    """Invented prose with copies, near copies, shared passages and odd rows; the last columns only clash by name."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.randint(1, 150)) for _ in range(40)]
    passage = prose(30)
    texts += [texts[3], texts[3], texts[5] + " more", prose(20) + "\n" + passage + "\n" + prose(9), passage, "x " * 300,
              None, "", " \n\t ", "Same line here\nSame line here\n", "\x00 zero   and\x1cmore 😀", prose(5000)]
    rows = [(i, t, rng.choice(["a", "b", "é", None]), "1", "2", "3") for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, texts[7], None, None, None, None), (2, "another text for the same id", "a", "", "", "")]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = scratch_dir(spark, "test-documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_contiguous_and_even(docs, empty, rows):
    found = shards.shard_by_bytes(docs, 4, shards.text_bytes(F.col("text")) + 8).collect()
    assert len(found) == len(rows)
    assert Counter(r["size"] for r in found) == Counter(len((r[1] or "").encode()) + 8 for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert ids == sorted(ids)
    held = Counter()
    for r in found:
        held[r["shard"]] += r["size"]
    assert all(abs(held[k] - sum(held.values()) / 4) <= max(r["size"] for r in found) for k in range(4))
    alike = Counter(r["shard"] for r in shards.shard_by_bytes(docs, 4, F.lit(8)).collect())
    assert set(alike) == set(range(4)) and max(alike.values()) - min(alike.values()) <= 1
    assert shards.shard_by_bytes(empty, 4, F.lit(8)).count() == 0


def test_mix_reaches_capped_targets(docs, empty):
    found = mixing.mix_sources(docs, word_count(F.col("text")), (3, 1, 2)).collect()
    targets = {r["source"]: (r["source_size"], r["target"]) for r in found}
    total = sum(s for s, _ in targets.values())
    order = sorted(targets, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    while True:  # clamp and share out the excess until nothing is above its cap
        left = 1.5 * total - sum(2 * targets[s][0] for s in capped)
        level = left / sum(weight[s] for s in order if s not in capped)
        over = {s for s in order if s not in capped and level * weight[s] > 2 * targets[s][0]}
        if not over:
            break
        capped |= over
    for s in order:
        assert targets[s][1] == pytest.approx(2 * targets[s][0] if s in capped else level * weight[s])
        taken = sum(r["size"] * r["repeats"] for r in found if r["source"] == s)
        assert abs(taken - targets[s][1]) <= max(r["size"] for r in found if r["source"] == s)
    assert mixing.mix_sources(empty, word_count(F.col("text")), (3, 1, 2)).count() == 0


def measured(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_ledger_counts_and_ablations(docs, empty, rows):
    ledger = quality_rules.rule_ledger(docs)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = ledger.select("doc_id", *columns, "failed_rules").collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((r[0], *measured(r[1])) for r in rows)
    mask = quality_rules.policy_mask("base")
    for r in quality_rules.rule_ablations(ledger).where("policy = 'base'").collect():
        bit = 1 << list(quality_rules.RULES).index(r["rule"])
        assert r["failed"] == sum(1 for x in found if x["failed_rules"] & bit)
        assert r["only_this"] == sum(1 for x in found if x["failed_rules"] & mask == bit)
    assert quality_rules.rule_ledger(empty).count() == 0


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("piece", [32_768, 7])
def test_simhash_groups(docs, rows, piece, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", piece)
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r[0], r[1] % 2 ** 64, r[2]) for r in found) == Counter(
        (r[0], p, lowest[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.drop_near_copies(docs).count() == len(set(group))


def test_bit_sliced_pairs():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2 ** 63, 90, dtype=np.uint64)
    values = np.concatenate([values, values ^ np.uint64(5), values ^ np.uint64(0b11111)])
    n = len(values)
    found = {(int(i), int(j)) for a, b in simhash.near_pairs(values, np.arange(n) + 1, np.full(n, n), 4) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if int(values[i] ^ values[j]).bit_count() <= 4}


def without_repeats(rows) -> Counter:
    texts = [(-1 if r[0] is None else r[0], (r[1] or "").encode(), r[0]) for r in rows]
    first: dict[bytes, int] = {}
    for key, text, _ in texts:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(key, first.get(text[i:i + 50], key))
    want = Counter()
    for key, text, doc_id in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < key:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[doc_id, len(text), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), kept] += 1
    return want


def test_repeats_against_every_window(docs, empty, rows):
    assert Counter((*r[:4], bytes(r[4])) for r in map(tuple, repeats.remove_repeats(docs).collect())) == without_repeats(rows)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_of_a_passage_after_many_different_texts(spark, rows, monkeypatch):
    """No merge grows with the number of documents that share a passage."""
    merge, most = repeats.earliest, 1 << 13

    def bounded(texts, ids, length):
        assert sum(map(len, texts)) <= 2 * most
        return merge(texts, ids, length)

    monkeypatch.setattr(repeats, "MERGED_BYTES", most)
    monkeypatch.setattr(repeats, "earliest", bounded)
    rng = random.Random(3)
    passage = rows[44][1]
    made = [(i, "".join(rng.choice("abcd ") for _ in range(60)) + passage + rng.choice("xyz") * 3) for i in range(900)]
    rng.shuffle(made)
    cloudpickle.register_pickle_by_value(repeats)  # so that tasks see the changed module
    try:
        found = repeats.remove_repeats(spark.createDataFrame(made, "doc_id bigint, text string").repartition(5)).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)
    assert Counter((*r[:4], bytes(r[4])) for r in map(tuple, found)) == without_repeats(made)


def test_leaks_are_exact(spark, docs, rows):
    long_text = rows[51][1].split()
    items = [(1, " ".join(long_text[900:930])), (2, " ".join(long_text[40:60]).upper()), (3, "never in any of the documents at all"),
             (4, "two words"), (5, None), (6, rows[44][1])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = Counter(map(tuple, decontaminate.find_leaks(docs, table).collect()))
    split = lambda t: decontaminate._shingles(decontaminate.word_list((t or "").encode()))
    want = Counter()
    for key, text in items:
        for r in rows:
            shared = len(split(text) & split(r[1]))
            if split(text) and shared >= 0.8 * len(split(text)):
                want[r[0], key, len(split(text)), shared] += 1
    assert found == want and want
    assert decontaminate.find_leaks(docs, table.limit(0)).count() == 0
    assert decontaminate.drop_leaking(docs, table).count() == len(rows) - sum(
        any(split(t) and len(split(t) & split(r[1])) >= 0.8 * len(split(t)) for _, t in items) for r in rows)


def test_long_items_are_sent_in_bounded_blocks(spark, docs, rows, monkeypatch):
    words = rows[51][1].split()
    table = spark.createDataFrame([(i, " ".join(words[500 * i:500 * i + 500])) for i in range(8)], "item_id bigint, text string")
    want = Counter(map(tuple, decontaminate.find_leaks(docs, table).collect()))
    text = {r["item_id"]: r["text"] for r in table.collect()}
    monkeypatch.setattr(decontaminate, "ITEM_BYTES_PER_PASS", 10_000, raising=False)
    sizes = [sum(len(text[key].encode()) for key, _ in index.items) for index in decontaminate._indexes(table, "item_id", "text")]
    assert len(sizes) > 1 and max(sizes) <= 10_000
    assert Counter(map(tuple, decontaminate.find_leaks(docs, table).collect())) == want and len(want) == 8


def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_dir(spark, "test-tokens")
    with open(path, encoding="utf-8") as f:
        written = token_files.write_token_files(docs, folder, f.read(), length=64)
    plain = Tokenizer.from_file(path)
    want = Counter()
    for r in rows:
        ids = plain.encode(r[1] or "", add_special_tokens=False).ids + [0]
        want[r[0], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    found = sorted(token_files.read_documents(written, folder).collect(), key=lambda r: r["start"])
    assert Counter((r["key"], r["n_tokens"], r["ids_crc32"]) for r in found) == want
    assert [r["start"] for r in found] == np.cumsum([0, *[r["n_tokens"] for r in found]])[:-1].tolist()
    ids, mask = token_files.read_sequence(folder, 0, 0)
    assert len(ids) == len(mask) == 64


def test_personal_data():
    def plain(t):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
                  if all(int(p) < 256 for p in m[0].split("."))]
        found += [(m.start(), m.end(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t)
                  if 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        found += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 9 <= len(digits(m)) <= 15]
        return sorted(found, key=lambda s: (s[0], s[2]))

    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("a@.-+ 12345678900( )x@.") for _ in range(rng.randint(0, 45)))
        assert personal_data.pattern_spans(text) == plain(text)
    # Made-up numbers that the patterns miss, and ones that are no personal data.
    texts = ["please call (555) 010-0188 now", "the order 4111111111111112 was sent", "nothing here", ""]
    base, every = zip(*personal_data.find_spans(texts, personal_data.trained()))
    assert not any(base) and personal_data.as_text(every[0]) == "phone:12:26" and not any(every[1:])
    # Made-up numbers of several words, with other numbers near.
    texts = ["01 55 50 10 10", "In 2019 call (555) 010-0188", "In 2019 call (555) 010-0188 in room 4 or 5"]
    found = [personal_data.as_text(every) for _, every in personal_data.find_spans(texts, personal_data.trained())]
    assert found == ["phone:0:14", "phone:13:27", "phone:13:27"]
    texts = ["ask tel 030 5550 1234 now", "iban DE61 2004 0060 0555 0077 12 for us", "w" * 200 + " " * 99 + "(555) 010-0188",
             "0" * 5000 + "1.2.3.4"]
    found = [personal_data.as_text(every) for _, every in personal_data.find_spans(texts, personal_data.trained())]
    assert found == ["phone:8:21", "", "phone:299:313", "ip:0:5007"]


def test_personal_data_of_odd_rows_and_long_texts(docs, empty, rows):
    assert personal_data.find_personal_data(docs).count() == len(rows) and personal_data.find_personal_data(empty).count() == 0
    took = []
    for n in (4000, 16_000):
        start = time.process_time()
        (base, every), = personal_data.find_spans(["a@b.example +49 30 5550101 x " * n], personal_data.trained())
        took.append(time.process_time() - start)
        assert len(base) == len(every) == 2 * n
    assert took[1] < 8 * took[0]


def test_field_on_lines_it_was_not_trained_on():
    """Numbers and addresses are made up."""
    lines = [("my phone is {} these days", "(303) 555-0145"), ("ring {} at home", "555-010-0166"), ("tel {} ab acht", "040 5550 2233"),
             ("telefon {} bitte", "0151 5550 277"), ("fax {} is broken", "(415) 555-0102"), ("appelez {} ce soir", "01 55 50 20 30")]
    clean = ["order 4222222222223 was lost", "in 1987 and 2011 they lost 3 to 2", "iban DE02 1203 0000 0055 5020 51 for us",
             "page 12 of 340 in part 7", "version 3.12.1 of the tool", "it was 12.50 on day 14", "from 09:15 to 17:45 in room 210"]
    texts = [line.format(number) for line, number in lines] + clean
    found = [every for _, every in personal_data.find_spans(texts, personal_data.trained())]
    hits = sum(any(text[a:b] == number.strip("(") or text[a:b] == number for a, b, _ in spans)
               for text, (_, number), spans in zip(texts, lines, found))
    assert hits >= 5 and sum(map(len, found[len(lines):])) <= 1


def test_line_quality_on_held_out_documents(spark, docs, rows):
    rng = random.Random(9)
    good = lambda: "\n".join(" ".join(rng.choice(["and", "the", "rain", "was", "over", "town"]) for _ in range(9)) for _ in range(4))
    bad = lambda: "\n".join(" ".join(rng.choice(["BUY!!", "NOW$$", "###", "***", "|"]) for _ in range(9)) for _ in range(4))
    made = [(i, bad() if i % 3 == 0 else good()) for i in range(120)]
    table = spark.createDataFrame(made, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(90)] + [(7, None), (None, 1)], "doc_id bigint, quality int")
    model = line_quality.fit_lines(table, labels)
    scores = {r["doc_id"]: r["score"] for r in line_quality.score_documents(table, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 != 0) for i in range(90, 120))
    odd = line_quality.score_documents(docs, model).collect()
    assert len(odd) == len(rows) and all(0 <= r["score"] <= 1 for r in odd)


def test_revisits(spark):
    stamp = "timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, {})"
    rows = [(1, "response", "http://www.A.example/p/?utm_source=x", 0, 200, '"v1"'), (2, "revisit", "https://a.example/p#top", 1, 304, 'W/"v1"'),
            (3, "response", "http://a.example/p", 2, 200, '"v2"'), (4, "revisit", "a.example/p", 2, 304, '"v1"'),
            (5, "revisit", "a.example/p", 3, 304, '"v1"'), (6, "revisit", "b.example", 3, 304, None), (7, "revisit", None, 3, 304, None),
            (8, "response", "a.example/p", 4, 500, '"v3"'), (9, "revisit", "a.example/p", 5, 304, None)]
    records = spark.createDataFrame(rows, "record_id bigint, record_type string, url string, hour int, status int, etag string").selectExpr(
        "*", stamp.format("hour") + " captured_at", "string(null) last_modified", "concat('d', record_id) payload_digest",
        "map('ETag', etag, 'Server', concat('s', record_id)) headers")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in found.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", 3), 6: ("no earlier response", None),
        7: ("no earlier response", None), 9: ("no validator", 3)}
    assert found[2]["headers"] == {"ETag": 'W/"v1"', "Server": "s1"} and found[5]["headers"] is None
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
