"""The corpus operators against plain Python over small rows, odd ones included."""

import collections
import hashlib
import itertools
import os
import math
import re
import textwrap
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import (components, decontamination, licence_scan, line_dedup, quality_rules, queries, simhash,
                        source_mixing, substring_dedup, token_records, url_filter)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def words(text):
    return WORD.findall(text or "")


def prose(n, seed=0, vocabulary=400):
    """Made-up text: each word is a number in letters, drawn by a fixed rule."""
    state, out = seed * 7919 + 13, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        out.append("w" + "abcdefghij"[state // 7 % 10] * (1 + state // 97 % 3) + str(state // 1009 % vocabulary))
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages and lines, junk, nulls and odd white space."""
    passage, long = prose(70, 99), prose(300, 5)
    texts = [
        None, "", " \n\t ", "one", "two words", "three short words", long, long, long + " extra", f"{prose(40, 1)} {passage} {prose(30, 2)}",
        f"{passage}\n{prose(60, 3)}", f"{prose(20, 4)}\n{passage}", " ".join(passage.split()[10:65]), "spam " * 200, "a b c " * 60,
        "É\u00a0x\u2003y İ ß \x1c\x85 ﬁ 漢字 <|endoftext|> don't", prose(5000, 8), "x" * 20000, "THE Same Line\n" * 3 + prose(55, 9),
        "%%% ### &&& " * 30 + prose(40, 10),
    ]
    texts += [f"{prose(60, 20 + i)}\n  The same LINE \t\n{prose(55, 50 + i)}" for i in range(12)]
    out = [(i, t, ("en", "de", None)[i % 3], ("a", "b", "é", None)[i % 4], "old") for i, t in enumerate(texts)]
    return out + [out[6], (None, long, None, None, "old"), (3, "another text under the same id", "en", "a", "old")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def table(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def without_repeats(pairs, window):
    """(id, text) to (id, words, removed, kept text) by looking up every window."""
    first, order = {}, lambda i: 2**63 if i is None else i
    for i, t in pairs:
        w = words(t)
        for a in range(len(w) - window + 1):
            key = tuple(w[a:a + window])
            first[key] = min(first.get(key, 2**63), order(i))
    out = []
    for i, t in pairs:
        w = words(t)
        gone = {p for a in range(len(w) - window + 1) if first[tuple(w[a:a + window])] < order(i) for p in range(a, a + window)}
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [3, 50])
def test_repeated_passages(docs, rows, window):
    found = substring_dedup.drop_repeated_passages(docs, window)
    assert found.columns == ["doc_id", "text", "lang", "source", "kept_text", "n_words", "n_removed"]
    assert collected(found, "doc_id", "n_words", "n_removed", "kept_text") == without_repeats([r[:2] for r in rows], window)


def test_repeated_passages_of_a_table(table):
    found = substring_dedup.drop_repeated_passages(table)
    expected = without_repeats([(r.doc_id, r.text) for r in table.collect()], 50)
    assert sum(r[2] for r in expected) > 0
    assert collected(found, "doc_id", "n_words", "n_removed", "kept_text") == expected


def without_lines(texts, least):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))
    count = collections.Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        stay = [line for line in lines if count[key(line)] < least]
        out.append((len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=repr)


def test_common_lines(docs, rows, table, monkeypatch):
    for df, texts in ((docs, [r[1] for r in rows]), (table, [r.text for r in table.collect()])):
        expected = without_lines(texts, 10)
        assert sum(e[1] for e in expected) > 0
        index = line_dedup.build_index(df)
        assert collected(line_dedup.drop_common_lines(df, index), "n_lines", "n_dropped", "kept_text") == expected
        monkeypatch.setattr(line_dedup, "MOST_BROADCAST_BYTES", -1)  # the way for filters too large to send
        assert collected(line_dedup.drop_common_lines(df, index), "n_lines", "n_dropped", "kept_text") == expected
        monkeypatch.undo()


def test_lines_can_be_added_and_taken_out(spark, docs):
    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = line_dedup.build_index(first)
    dropped = lambda i: collected(line_dedup.drop_common_lines(docs, i), "doc_id", "n_dropped", "kept_text")
    before = dropped(index)
    both = line_dedup.add_documents(index, second)
    assert dropped(both) == dropped(line_dedup.build_index(docs.where("doc_id is not null"))) != before
    again = line_dedup.remove_documents(both, second)
    assert dropped(again) == before
    assert collected(again.counts, "key", "n_docs") == collected(index.counts, "key", "n_docs")
    assert not any(any(r.data) for r in again.filters.collect())


def test_cuckoo_filter():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**63, 30000, dtype=np.uint64)
    made = line_dedup.CuckooFilter.sized(20000)
    made.insert(keys[:20000])
    assert made.contains(keys[:20000]).all() and made.contains(keys[20000:]).mean() < 0.01
    made.delete(keys[:10000])
    assert made.contains(keys[10000:20000]).all() and made.contains(keys[:10000]).mean() < 0.01
    small = line_dedup.CuckooFilter.sized(1)
    small.insert(keys)
    assert small.contains(keys).all()


def plain_fingerprint(text):
    w = ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in words(text)]
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(ids, prints, distance=3):
    left = list(range(len(ids)))
    out = {}
    while left:
        group, queue = [], [left.pop()]
        while queue:
            i = queue.pop()
            group.append(i)
            near = [j for j in left if bin(prints[i] ^ prints[j]).count("1") <= distance]
            left = [j for j in left if j not in near]
            queue += near
        known = [ids[i] for i in group if ids[i] is not None]
        out |= {i: (min(known, default=None), group[0]) for i in group}
    return out


@pytest.mark.parametrize("crowded", [2000, 2])
def test_near_duplicates(docs, rows, table, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    for df, pairs in ((docs, [r[:2] for r in rows]), (table, [(r.doc_id, r.text) for r in table.collect()])):
        prints = [plain_fingerprint(t) for _, t in pairs]
        root = least_reachable([i for i, _ in pairs], prints)
        expected = sorted(((i, p - (p >> 63 << 64), root[n][0]) for n, ((i, _), p) in enumerate(zip(pairs, prints))), key=repr)
        assert len({e[2] for e in expected}) < len(expected)
        assert collected(simhash.near_duplicates(df), "doc_id", "fingerprint", "component_id") == expected
        kept = simhash.drop_near_duplicates(df)
        assert kept.columns == df.columns and kept.count() == len(set(root.values()))


def test_fingerprints_in_a_chain(spark, monkeypatch):
    """Fingerprints that only a chain of links connects, under one crowded key."""
    monkeypatch.setattr(simhash, "CROWDED", 3)
    chain = [(1 << 3 * i) - 1 for i in range(20)]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in chain], "fingerprint long"))
    found = components.connected_components(links)
    assert {(r.node, r.root) for r in found.collect()} == {(c, 0) for c in chain}


def test_position_sets_spare_one():
    for distance in range(8):
        sets = simhash.position_sets(distance)
        assert all(any(not set(bad) & set(s) for s in sets) for bad in itertools.combinations(range(8), distance))


def test_token_records(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    encode = lambda t: [*plain.encode(t or "", add_special_tokens=False).ids, 1]
    for wide in (False, True):
        index = token_records.write_token_records(docs, f"file://{tmp_path}/{wide}", path, wide=wide)
        assert index.count() == len(rows)
        shuffled = token_records.read_token_records(index.orderBy(F.rand(3)), wide)
        assert collected(shuffled, "doc_id", "ids") == sorted(((i, encode(t)) for i, t, *_ in rows), key=repr)
    found = token_records.with_checksums(token_records.with_starts(index), wide).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in found:
        assert r.start == start
        start += r.n_tokens
    assert {r.ids_crc32 for r in found} == {zlib.crc32(b"".join(x.to_bytes(4, "little") for x in encode(t))) for _, t, *_ in rows}


def test_damaged_records_are_noticed(docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = token_records.write_token_records(docs.where("doc_id = 6").limit(1), f"file://{tmp_path}", path)
    file = next((tmp_path / "records").glob("*.bin"))
    data = bytearray(file.read_bytes())
    data[40] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_token_records(index).collect()


def test_plain_words_match_whole_texts(table):
    """The shortcut for plain words gives the ids of the whole text."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    made, plain = token_records.WordTokenizer(path, "<u4"), Tokenizer.from_file(path)
    assert made.parts_words
    for r in table.limit(60).collect():
        assert made.encode(r.text.encode()) == b"".join(i.to_bytes(4, "little") for i in plain.encode(r.text, add_special_tokens=False).ids)


def measures(text):
    w = words(text)
    count = collections.Counter(zip(w, w[1:], w[2:]))
    repeated = {p for a in range(len(w) - 2) if count[tuple(w[a:a + 3])] > 1 for p in range(a, a + 3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_quality_measures(docs, rows, table):
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for df, pairs in ((docs, [r[:2] for r in rows]), (table, [(r.doc_id, r.text) for r in table.collect()])):
        assert collected(quality_rules.with_base_measures(df), *columns) == sorted(((i, *measures(t)) for i, t in pairs), key=repr)


def test_quality_thresholds_follow_the_source(spark):
    """Symbols are usual in one source and junk in the other."""
    line = "| " + prose(3, 1) + " | "
    rows = [(i, prose(80, i) + (" |" * 40 if i % 2 else ""), "en", "tables" if i % 2 else "prose", "") for i in range(200)]
    rows.append((1000, prose(80, 1000) + " |" * 40, "en", "prose", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = quality_rules.apply_quality_rules(quality_rules.with_base_measures(docs))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [1000], line


@pytest.mark.parametrize("n", [1, 5, 49, 50, 51])
def test_rare_languages_keep_their_long_words(spark, n):
    """Made-up texts with few spaces, among many with short words."""
    few_spaces = lambda i: " ".join(w * (3 + i % 3) for w in prose(60, i).split())
    rows = [(i, prose(80, i), "en", "web", "") for i in range(200)] + [(1000 + i, few_spaces(i), "th", f"s{i % 2}", "") for i in range(n)]
    judged = quality_rules.apply_quality_rules(quality_rules.with_base_measures(spark.createDataFrame(rows, SCHEMA)))
    assert judged.where("not kept").count() == 0


def test_quality_thresholds_have_no_step(spark):
    """One more document hardly moves a source's limit, also from 49 to 50."""
    def limit(n):
        rows = [(i, prose(80, i), "en", "prose", "") for i in range(200)] + [(1000 + i, prose(80, i) + " |" * 40, "en", "tables", "") for i in range(n)]
        measured = quality_rules.with_base_measures(spark.createDataFrame(rows, SCHEMA))
        return quality_rules.thresholds(measured).where("source = 'tables'").first().most_symbol_share

    few, more, many = limit(5), limit(49), limit(50)
    assert few != more and abs(many - more) < 0.05


def test_quality_verdicts_against_plain_quantiles(docs, table):
    """Each verdict follows from sorted values, and is the same however rows are spread."""
    names = list(quality_rules.MEASURES)

    def limits(values):
        """The usual maximum of each measure, from values rounded as in a sketch."""
        out, base = [], quality_rules.SKETCH_BASE
        for name, column in zip(names, zip(*values)):
            rounded = sorted(2 * base ** math.ceil(math.log(v) / math.log(base)) / (1 + base) if v else 0 for v in column)
            middle, low = (rounded[max(0, math.ceil(q * len(rounded)) - 1)] for q in (0.5, 0.05))
            out.append(middle + quality_rules.SPREADS * (middle - low) + quality_rules.MEASURES[name][1])
        return out

    for df in (docs, table):
        measured = quality_rules.with_base_measures(df).cache()
        rows = measured.select("*", F.xxhash64("doc_id", "text").alias("key")).collect()
        values = {r.key: (r.n_symbols / r.n_words, r.n_dup_lines / r.n_lines, r.word_chars / r.n_words) for r in rows if not r.base_failed}
        by = lambda *keys: {k: [values[r.key] for r in rows if r.key in values and tuple(r[c] for c in keys) == k]
                            for k in {tuple(r[c] for c in keys) for r in rows if r.key in values}}
        own, language, everything = by("lang", "source"), by("lang"), limits(list(values.values()))
        expected = []
        for r in rows:
            kept = r.key in values
            if kept:
                group, wider = own[r.lang, r.source], language[r.lang,]
                for i, name in enumerate(names):
                    n, share, slack = len(wider), min(1, len(wider) / 50), quality_rules.MEASURES[name][1]
                    parent = limits(wider)[i]
                    parent = parent + slack * (max(50 / n, 1) - 1) if name == "word_length" else share * parent + (1 - share) * everything[i]
                    share = min(1, len(group) / 50)
                    kept = kept and values[r.key][i] <= share * limits(group)[i] + (1 - share) * parent
            expected.append((r.doc_id, r.text, kept))
        for spread in (measured, measured.repartition(7)):
            assert collected(quality_rules.apply_quality_rules(spread), "doc_id", "text", "kept") == sorted(expected, key=repr)


def test_quality_agrees_with_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    judged = queries.quality_verdicts(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("n_words >= 50")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.985 and shares[0] < 0.15, shares


def test_source_mix(docs, rows, table):
    for df, pairs in ((docs, [(r[3], r[1]) for r in rows]), (table, [(r.source, r.text) for r in table.collect()])):
        sizes = collections.Counter()
        for s, t in pairs:
            sizes[s] += len(words(t))
        order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
        target, full = {}, set()
        while True:  # share out, stop those over their limit, share the rest anew
            rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
            open_weight = sum(weight[s] for s in sizes if s not in full)
            target = {s: 2 * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
            over = {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}
            if not over:
                break
            full |= over
        found = source_mixing.mix_sources(df)
        joined = found.join(df.select("source", F.xxhash64("doc_id", F.lit(1), "text").alias("row_key")).distinct(), "row_key").collect()
        assert found.count() == len(pairs)
        taken, longest = collections.Counter(), max(r["size"] for r in joined)
        for r in joined:
            assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
            assert 0 <= r.taken <= 2 * r["size"]
            taken[r.source] += r.taken
        assert all(abs(taken[s] - target[s]) <= 2 * longest for s in sizes)
        again = source_mixing.mix_sources(df.repartition(5))
        assert collected(again, "doc_id", "row_key", "taken") == collected(found, "doc_id", "row_key", "taken")
        mixed = source_mixing.mixed_documents(df)
        assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in joined)


def test_every_copy_of_equal_rows_is_delivered(spark):
    """Large groups of equal made-up rows, also in two sources, where the budget ends inside a group."""
    rows = [(1, prose(10), "en", s, "x") for s in ("a", "b", None) for _ in range(60)] + [(i, prose(7, i), "en", "a", "x") for i in range(2, 20)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for share in (0.3, 1.2, 1.5):
        plan, mixed = source_mixing.mix_sources(docs, share=share), source_mixing.mixed_documents(docs, share=share)
        expected = {(r.doc_id, r.source): r.n for r in plan.groupBy("doc_id", "source").agg(F.sum("copies").alias("n")).collect() if r.n}
        found = {(r.doc_id, r.source): r["count"] for r in mixed.groupBy("doc_id", "source").count().collect()}
        assert found == expected and any(n % 60 for (i, _), n in found.items() if i == 1)


def test_texts_stay_where_they_are_in_the_mix(spark, table):
    """Each document comes as often as planned, and no text is shuffled, however many documents there are."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, value in zip(before, ("-1", "false")):
            spark.conf.set(k, value)
        mixed = source_mixing.mixed_documents(table.where("doc_id is not null").dropDuplicates(["doc_id"]).localCheckpoint())
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning(_key" not in plan
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    docs = table.where("doc_id is not null").dropDuplicates(["doc_id"]).localCheckpoint()
    for share in (0.4, 1.5):
        planned = {r.doc_id: r.copies for r in source_mixing.mix_sources(docs, share=share).collect() if r.copies}
        assert {r.doc_id: r["count"] for r in source_mixing.mixed_documents(docs, share=share).groupBy("doc_id").count().collect()} == planned


def test_benchmark_passages(spark, docs):
    item, short = prose(40, 77), prose(15, 78)
    w = item.split()
    planted = {
        1: f"{prose(30, 1)} {item} {prose(30, 2)}",
        2: prose(30, 3) + " " + " ".join("other" if i % 7 == 3 else x for i, x in enumerate(w)),  # one word in seven replaced
        3: " ".join(w[:13]).upper().replace(" ", ", "),
        4: short,
        5: " ".join(w[:9]) + " " + prose(50, 4),
        6: prose(200, 5),
    }
    texts = spark.createDataFrame([(i, t, "en", "a", "") for i, t in planted.items()], SCHEMA).unionByName(docs)
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, "too short to tell"), (1, item)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(texts, benchmark)
    assert collected(found, "doc_id", "item_id") == [(1, 1), (2, 1), (3, 1), (4, 2)]
    assert decontamination.drop_contaminated(texts, benchmark).count() == texts.count() - 4


def test_masks_tolerate_two_replaced_words():
    spans = [(mask, start) for mask in decontamination.MASKS for start in range(13 - mask[-1])]
    for bad in itertools.combinations(range(13), 2):
        assert any(not {start + m for m in mask} & set(bad) for mask, start in spans)


def test_licences(spark, docs):
    rows = [
        (1, prose(30) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(20)), (2, "released under the MIT  license"), (3, "The MIT licence is short"),
        (4, "Licensed under CC BY-NC 4.0."), (5, "Licensed under CC BY-SA 4.0."), (6, None), (7, ""), (1, "All rights reserved."),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert collected(licence_scan.scan_licences(texts), "doc_id", "licence") == [
        (1, "Apache-2.0"), (1, "LicenseRef-all-rights-reserved"), (2, "MIT"), (4, "CC-BY-NC-4.0"), (5, "CC-BY-SA-4.0")]
    assert licence_scan.scan_licences(docs).count() == 0


def test_licences_within_texts(spark):
    """Notices inside lines, and whole licences wrapped, altered or cut, between made-up prose."""
    text = lambda name: (licence_scan.LICENCE_TEXTS / f"{name}.txt").read_text("utf-8")
    altered = " ".join("other" if i % 25 == 9 else w for i, w in enumerate(text("Apache-2.0").split()))
    rows = [
        (1, f"{prose(300, 1)}\nCopyright 2020 Somebody\n\n{textwrap.fill(text('MIT'), 40)}\n{prose(400, 2)}", "MIT"),
        (2, f"{prose(9, 3)} Thanks for reading. Licensed under CC BY 4.0. {prose(9, 4)}", "CC-BY-4.0"),
        (3, f"{prose(700, 5)} {altered} {prose(700, 6)}", "Apache-2.0"),
        (4, f"{prose(90, 7)} {text('BSD-3-Clause')[:900]}", None),
        (5, f"{prose(900, 8)} the software is provided as is, {prose(900, 9)} under the terms of the program", None),
        (6, f"{text('GPL-3.0-only')} {prose(50, 10)}", "GPL-3.0-only"),
        (None, f"{prose(50, 11)} {text('ISC')}", "ISC"),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in licence_scan.scan_licences(docs.union(docs)).collect()}
    assert {(i, n) for i, _, n in rows if n} <= found and not {i for i, _ in found} & {4, 5}, found


def test_licences_against_all_templates(spark, table):
    """The size bounds lose no match that comparing with every template finds."""
    normal = lambda t: re.findall(r"[^\W_]+", t.lower())
    pairs = lambda w: {*zip(["", *w[:-1]], w)}
    templates = [(n, pairs(normal(t))) for n, t in licence_scan.NOTICES]
    expected = set()
    for r in table.collect():
        for line in {*r.text.split("\n"), r.text}:
            own = pairs(normal(line))
            best = min(((-2 * len(own & t) / (len(own) + len(t)), n) for n, t in templates), default=(0, ""))
            if own and best[0] <= -0.8:
                expected.add((r.doc_id, best[1]))
    assert expected and collected(licence_scan.scan_licences(table), "doc_id", "licence") == sorted(expected, key=repr)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One <b>two</b><br>three&nbsp; four<p>Caf&#233; 1 &lt; 2<section id="comments"><p>First!</p></section></article>
<aside>More</aside><form><p>Mail</p></form><footer>&copy; host</footer></body></html>"""


def test_url_rules(spark):
    cases = {
        "https://Shop.COM/a?x=1": ("shop.com", "/a", "com/", "allow"), "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://a.www.example.com/en/b#c": ("a.www.example.com", "/en/b", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"), "x://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        "x://b.net/ES/1": ("b.net", "/ES/1", None, None), None: ("", "", None, None), "no scheme/com/": ("", "", None, None), "": ("", "", None, None),
        "http://b.com": ("b.com", "", None, None), "http://É.com/\n/x": ("É.com", "/\n/x", "com/", "allow"), "http://net?/es/": ("net", "", None, None),
    }
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    for r in url_filter.ruled(urls, queries.URL_RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]


def test_url_models_on_held_out_addresses(spark):
    """The models learn what rules can't say of other hosts: here, made-up spam words in paths."""
    words_of = lambda good, i: f"{'garden' if good else 'casino'}-{('tips', 'news', 'club')[i % 3]}-{i * 7919 % 1000}"
    rows = [(f"http://{'good' if i % 2 else 'bad'}.example/{words_of(i % 2, i)}",) for i in range(400)]
    rows += [(f"http://other.example/{words_of(i % 2, i)}",) for i in range(400, 500)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "url string"), [("allow", "good.example/"), ("block", "bad.example/")])
    unruled = found.where("rule is null").collect()
    right = sum((r.verdict == "allow") == ("garden" in r.path) for r in unruled)
    assert len(unruled) == 100 and right >= 95


@pytest.mark.parametrize("most", [0, 300_000])
def test_url_scores_from_exact_counts(spark, monkeypatch, most):
    """Many distinct made-up addresses, scored by plain counting of every run of characters."""
    import math

    monkeypatch.setattr(url_filter, "MOST_BROADCAST_RUNS", most)
    code = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40].translate(str.maketrans("0123456789", "ghijklmnop"))
    urls = [f"http://{('good', 'bad', 'other')[i % 3]}.example/{code(i)}é" for i in range(3000)] + ["http://good.example/again"] * 3
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_filter.filter_urls(frame, [("allow", "good.example/"), ("block", "bad.example/")]).collect()
    held = {r.address for r in frame.select(F.substring("url", 8, 100).alias("address")).where("pmod(xxhash64(address), 5) = 0").collect()}
    padded = lambda a: "\x02" * 4 + a + "\x03"
    seen = {"allow": collections.Counter(), "block": collections.Counter()}
    for r in found:
        if r.rule and r.host + r.path not in held:
            p = padded(r.host + r.path)
            seen[r.verdict].update((p[i - k:i], c) for i in range(4, len(p)) for k in range(5) for c in (p[i], None))

    def likelihood(kind, p, i):
        out = 1 / 128
        for k in range(5):
            out = (seen[kind][p[i - k:i], p[i]] + 2 * out) / (seen[kind][p[i - k:i], None] + 2)
        return math.log(out)

    assert len(found) == len(urls)
    for r in found[::50]:
        p = padded(r.host + r.path)
        assert r.score == pytest.approx(sum(likelihood("allow", p, i) - likelihood("block", p, i) for i in range(4, len(p))) / (len(p) - 4), abs=1e-6)


def test_digest_columns(spark, tables_dir):
    found = queries.unrepeated_passages(spark, tables_dir).orderBy("doc_id").first()
    text = spark.read.parquet(f"{tables_dir}/documents.parquet").orderBy("doc_id").first().text
    assert found.kept_sha256 == hashlib.sha256(" ".join(words(text)).encode()).hexdigest()
