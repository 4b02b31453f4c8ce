"""Corpus operators on small invented rows, compared with plain versions, and their odd cases."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalwatch.llm import (
    components, embedding_duplicates, language_id, mixing, near_duplicates, packing, personal_data, quality,
    repeated_passages, secret_scan, token_store, tokens,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, target string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def table(spark, texts, source="a"):
    """Documents with two extra columns whose names results use too."""
    return spark.createDataFrame([(i, t, "en", source, 0, -1, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "word", words(1, 30_000), words(2, 80), words(2, 80)]


@pytest.fixture(scope="module")
def operators():
    bytes_file, words_file = tokens.vocabulary("byte_bpe_50k.json"), tokens.vocabulary("word_bpe_49k.json")

    def token_file(docs, path):
        token_store.write_tokens(docs, words_file, path)
        return token_store.read_documents(docs.sparkSession, path)

    return {
        "mixing": lambda d, _: mixing.mix_sources(d),
        "near duplicates": lambda d, _: near_duplicates.near_duplicates(d),
        "language": lambda d, _: language_id.identify_languages(d, language_id.fit_languages(d)),
        "secrets": lambda d, _: secret_scan.scan_secrets(d),
        "personal data": lambda d, _: personal_data.scan_personal_data(d, personal_data.fit_field(d)),
        "quality": lambda d, _: quality.judge_documents(d),
        "repeats": lambda d, _: repeated_passages.remove_repeats(d),
        "packing": lambda d, _: packing.pack_documents(d, bytes_file).where("piece = 0"),
        "token file": token_file,
    }


@pytest.mark.parametrize("name", [
    "mixing", "near duplicates", "language", "secrets", "personal data", "quality", "repeats", "packing", "token file",
])
def test_odd_and_empty_tables(spark, operators, tmp_path, name):
    docs = table(spark, ODD, source=None)
    assert sorted(r.doc_id for r in operators[name](docs, f"{tmp_path}/odd").collect()) == list(range(len(ODD)))
    assert operators[name](docs.limit(0), f"{tmp_path}/none").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)]
    found = {r.id: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 130), 100)}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 16))
    rows = np.vstack([base, base[:20] + 0.05 * draw.standard_normal((20, 16)), base[:20] + 0.35 * draw.standard_normal((20, 16)), base[:3]])
    data = [(i, [float(x) for x in r], 0) for i, r in enumerate(rows)]
    data += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0)]
    found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"))
    unit = embedding_duplicates.unit_rows(rows)
    wanted = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == len(data)
    assert [got[i].n_links for i in range(len(rows))] == list(wanted)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_vector_with_many_partners_that_are_not_linked_with_each_other(spark):
    noise = np.random.default_rng(4).standard_normal((3000, 384))
    noise[:, 0] = 0
    rows = 0.39 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows[:, 0] = 0.92
    rows = [np.eye(384)[0], *rows]
    found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(0, 3000, 0), *[(i, 1, 0) for i in range(1, 3001)]}


def test_vector_links_do_not_depend_on_partitions(spark):
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((3, 64))
    rows = [*rows, *(rows + 0.3 * draw.standard_normal((3, 64)))]
    unit = embedding_duplicates.unit_rows(rows)
    wanted = list((unit @ unit.T >= 0.9).sum(axis=1) - 1)
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>"))
        assert [n for _, n in sorted((r.vec_id, r.n_links) for r in found.collect())] == wanted
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_near_copies_join_and_others_stay(spark):
    text = words(5, 300)
    near = text.replace(text.split()[150], "changed", 1)
    shared = words(6, 100)
    found = near_duplicates.near_duplicates(table(spark, [text, near, text, *[f"{shared} {words(s, 100)}" for s in range(50, 90)]]))
    group = {r.doc_id: r.component_id for r in found.collect()}
    assert group == {0: 0, 1: 0, 2: 0, **{i: i for i in range(3, 43)}}


def test_near_copies_among_many_texts_with_one_passage(spark):
    passage = words(6, 100)
    texts = [f"{passage} {words(s, 60)}" for s in range(100, 160)]
    found = near_duplicates.near_duplicates(table(spark, [*texts, *[f"{t} one more" for t in texts]]))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 60 for i in range(120)}


def edited(text: str, seed: int, edits: int) -> str:
    """``text`` with some words replaced, far enough from each other to change five shingles each."""
    draw, changed = random.Random(seed), text.split()
    step = len(changed) // edits
    for i in range(edits):
        changed[i * step + draw.randrange(5, step - 5)] = f"new{seed}x{i}"
    return " ".join(changed)


def test_separately_edited_copies_join_through_their_original(spark):
    text = words(8, 300)
    found = near_duplicates.near_duplicates(table(spark, [text, *[edited(text, s, 6) for s in range(400)]]))
    assert {r.component_id for r in found.collect()} == {0}


def test_edited_copies_among_many_texts_with_one_template(spark):
    template = words(9, 240)
    texts = [f"{template} {words(s, 60)}" for s in range(1000, 1400)]
    found = near_duplicates.near_duplicates(table(spark, [*texts, *[edited(t, s, 6) for s, t in enumerate(texts)]]))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 400 for i in range(800)}


def test_near_copies_with_much_repetition_match_brute_force(spark):
    draw, texts = random.Random(12), []
    for i in range(300):
        sentences = [words(5000 + 40 * i + j, 12) for j in range(12)]
        text = " ".join(s for s in sentences for _ in range(draw.choice([1, 1, 2, 5, 9])))
        texts += [text, edited(text, i, draw.randrange(2, 9))]

    def elements(text):
        """Each shingle once, and once more whenever its count doubles."""
        parts = text.split()
        counts = Counter(tuple(parts[i:i + 5]) for i in range(len(parts) - 4))
        return {(shingle, unit) for shingle, n in counts.items() for unit in range(n.bit_length())}

    sets = [elements(t) for t in texts]
    alike = [i for i in range(0, 600, 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])]
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    joined = [i for i in range(0, 600, 2) if group[i + 1] == i]
    assert 60 < len(alike) < 290 and set(joined) <= set(alike)
    assert len(joined) >= 0.99 * len(alike)


def test_only_keys_of_several_texts_are_shuffled_with_their_texts(spark, monkeypatch):
    plans, write = {}, near_duplicates.stored

    def noted(rows, job):
        plans[job] = rows._jdf.queryExecution().executedPlan().toString()
        return write(rows, job)

    monkeypatch.setattr(near_duplicates, "stored", noted)
    docs = table(spark, [words(1, 60), words(1, 60) + " more", None, "", words(2, 60)])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(found) == 5 and len(set(found.values())) == 4
    # Texts are grouped into classes once, and their keys are filtered before they meet the shared ones.
    assert [job for job, plan in plans.items() if "min(doc_id" in plan] == ["shingle-classes"]
    assert "getbit" in plans["shingle-group-members"]


def test_repeated_ids_and_clashing_columns(spark):
    texts = [words(5, 50), words(6, 50)]
    rows = [(1, texts[0], 0, 0, 0), (7, texts[0], 0, 0, 0), (7, texts[1], 0, 0, 0), (None, texts[0], 0, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, asked int, size int, shingle_set int")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {1: (1, True), 7: (7, True)}
    assert near_duplicates.without_near_duplicates(docs).count() == 4


def test_columns_named_like_those_of_the_operators(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 7, 7), (2, [1.0, 0.1], 7, 7)], "vec_id long, embedding array<double>, links int, vector int")
    assert [r.component_id for r in embedding_duplicates.near_duplicate_vectors(vectors).collect()] == [1, 1]
    docs = spark.createDataFrame([(i, words(i, 30), "a", 5, 6, 7) for i in range(40)], "doc_id long, text string, source string, times int, col int, copy int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {(r.times, r.col, r.copy) for r in mixed.collect()} == {(5, 6, 7)}
    assert mixed.count() == 60


def test_mix_meets_targets(spark):
    docs = [(i, words(i, 20 + i % 50), "en", f"s{i % 4}", 0) for i in range(800)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 70
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert {r.copies for r in rows} <= {0, 1, 2}


def test_only_failing_rows_go_where_ids_are_null_or_repeat(spark):
    good = [words(s, 80) for s in range(4)]
    rows = [(None, good[0]), (None, "short"), (None, None), (7, good[1]), (7, "short"), (8, good[2]), (9, good[3])]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    assert sorted(r.text for r in quality.good_documents(docs).collect()) == sorted(good)


def test_repeats_match_brute_force(spark):
    passage = words(7, 60)
    texts = [f"{words(1, 40)} {passage} é", f"{passage} {words(2, 50)}", words(3, 100), "ab" * 300, f"x{passage[:199]}"]
    for keep_first in (False, True):
        got = {r.doc_id: r for r in repeated_passages.remove_repeats(table(spark, texts), keep_first=keep_first).collect()}
        seen: dict[bytes, list] = {}
        for i, t in enumerate(texts):
            for s in range(len(t.encode()) - 199):
                seen.setdefault(t.encode()[s : s + 200], []).append((i, s))
        for i, t in enumerate(texts):
            gone = {b for places in seen.values() if len(places) > 1 for j, s in places[keep_first:] if j == i for b in range(s, s + 200)}
            assert bytes(got[i].kept) == bytes(x for b, x in enumerate(t.encode()) if b not in gone)


def test_secrets_need_a_right_checksum():
    # Invented credentials.
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good, bad = f"ghp_{body}{secret_scan.checksum_text(body)}", f"ghp_{body}000000"
    assert [s.kind for s in secret_scan.find_secrets(f"é {good} {bad}")] == ["code_host"]
    assert secret_scan.find_secrets('é API_KEY = "abcdef" token: abc') == [("assign", 2, 19)]


def test_likely_phone_follows_its_clear_mention(spark):
    # Invented phone numbers.
    docs = table(spark, [f"{words(i, 5)} +1{5550100000 + i} {i} items, +1{5550100000 + i} {i} items" for i in range(300)])
    field = personal_data.fit_field(docs)
    spans = personal_data.find_personal_data("call +15550100001 or 15550100001 now", field)
    assert ("phone", 5, 17) in spans
    tokens_of = personal_data.open_tokens("call +15550100001 or 15550100001 now")
    alone = personal_data.token_probabilities(personal_data.open_tokens("call 15550100001 now"), field)[0]
    together = personal_data.token_probabilities(tokens_of, field, np.array([personal_data.LABELS.index("phone"), 0]))[1]
    assert together[personal_data.LABELS.index("phone")] > alone[personal_data.LABELS.index("phone")]


def test_one_clear_mention_decides_all_later_ones():
    # Invented phone numbers; the later mentions lack the plus sign that the pattern needs.
    size = len(personal_data.LABELS)
    unary = np.zeros((personal_data.FEATURES, size))
    unary[0, 0] = 1.0  # every token is rather none, taken by itself
    field = personal_data.RandomField(unary, np.zeros((size, size)), 6 * np.eye(size))
    later = " and then again ".join(["15550100001"] * 20)
    found = personal_data.find_personal_data(f"call +15550100001 or {later} but not 4711", field)
    assert [s.kind for s in found] == ["phone"] + ["likely_phone"] * 20
    assert personal_data.find_personal_data(f"{later} but not 4711", field) == []


def test_quality_measures_match_brute_force(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "b", "é", "a b a", " ", "  ", "\n", "\t", "\x0b", "#", "\u00a0"], k=draw.randrange(0, 90))) for _ in range(300)]
    found = {r.doc_id: r for r in quality.measure_documents(table(spark, [*texts, None]).withColumn("source", F.lit("s"))).collect()}
    for i, text in enumerate([*texts, ""]):
        parts = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(parts[k : k + 3]) for k in range(len(parts) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(parts), sum(map(len, parts)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
        )
        assert r.base_failed == (len(parts) < 50 or 100 * len(covered) > 50 * len(parts))


def test_held_out_language(spark):
    letters = {"en": "abcde", "fr": "vwxyzé"}
    rows = [(i, "".join(random.Random(i).choices(letters[k] + " ", k=60)), k) for i in range(200) for k in [("en", "fr")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs.where(language_id.held_out()), model).collect()
    assert found and all(r.lang_pred == ("en", "fr")[r.doc_id % 2] for r in found)
    texts = ["123 !", None, "", "abc" * 50_000, "xyz", "É", "a1"]
    languages, scores = language_id.predict(texts, model)
    assert list(languages) == ["und", "und", "und", "en", "fr", "fr", "en"] and list(scores[:3]) == [0, 0, 0]
    for text, language, score in zip(texts[3:], languages[3:], scores[3:]):
        # Text by text, one n-gram after the other.
        logs = model.priors + sum(model.weights[b].astype(float) for part in language_id.gram_buckets(text[:3000]) for b in part)
        assert model.languages[logs.argmax()] == language
        assert len(text) > 3000 or score == pytest.approx(1 / np.exp(logs - logs.max()).sum())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(file):
    encoder = tokens.TextEncoder(tokens.vocabulary(file))
    texts = ["a  b   c", " lead", "trail ", "x \n y", "A\n\n b  \tc", "don't stop's.\nNext, line", "ΟΔΟΣ ΟΔΟΣ. THE the", "\n", words(1, 50)]
    for _ in range(2):  # the second time from kept pieces
        for text, ids in zip(texts, encoder.encode(texts)):
            assert list(ids) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_texts_encode_like_a_fresh_tokenizer(file):
    encoder, plain = tokens.TextEncoder(tokens.vocabulary(file)), Tokenizer.from_str(tokens.vocabulary(file))
    draw = random.Random(11)
    # Letters that lower case or composition splits, marks, odd white space, and names of special tokens.
    odd = [*"İıßẞΣσǅÉé\u0958\ufb1d\u0307\u0301\u093c\u200d\u00a0\u2003\x85\x1c\t\r🙂½²５", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'s", "'LL"]
    signs = [*"aAbzI", *odd, *"  \n.,.,!'-7"]
    texts = ["BİR İKİ ÜÇ", "GELDİ. GELDİ, x", *["".join(draw.choices(signs, k=draw.randrange(1, 30))) for _ in range(6000)]]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert list(ids) == plain.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_simple_words_need_no_splitting_rules(file):
    encoder = tokens.TextEncoder(tokens.vocabulary(file))
    pieces = ["the", "Straße,", "ÉTÉ.&&&", "слово", "naïve-", "x;", 'end."', "a" * 60]
    assert all(map(encoder.simple.fullmatch, pieces))
    found = encoder._learn_simple(pieces)
    for piece in pieces:
        assert list(np.frombuffer(found[piece], np.uint32)) == encoder.tokenizer.encode(f" {piece}", add_special_tokens=False).ids


def test_packing_leaves_no_words_with_the_workers(spark):
    content = tokens.vocabulary("byte_bpe_50k.json")
    docs = spark.range(40, numPartitions=4).selectExpr("id as doc_id", "concat('some made up text ', id) as text")
    assert packing.cut_documents(docs, content).count() == 40

    def kept(frames):
        for frame in frames:
            yield frame.assign(id=len(tokens.text_encoder(content).known))

    assert {r.id for r in spark.range(40, numPartitions=4).mapInPandas(kept, "id long").collect()} == {0}


def test_sequences_are_full_and_whole():
    lengths = np.random.default_rng(3).integers(1, 2049, 3000)
    sequence, offset = packing.best_two_fit(lengths, 2048)
    for s in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert list(offset[own]) == [0, *np.cumsum(lengths[own])[:-1]] and lengths[own].sum() <= 2048
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 2048


def test_token_file_round_trip(spark, tmp_path):
    ids = np.random.default_rng(0).integers(0, 70_000, 5000)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert (token_store.token_at(levels, np.arange(5000)) == ids).all()
    content, texts = tokens.vocabulary("word_bpe_49k.json"), [words(i, i) for i in range(40)]
    token_store.write_tokens(table(spark, texts).repartition(5), content, f"{tmp_path}/ids")
    start = 0
    for row, found in zip(token_store.read_documents(spark, f"{tmp_path}/ids").orderBy("doc_id").collect(), tokens.text_encoder(content).encode(texts)):
        whole = np.append(found, 2).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(whole), zlib.crc32(whole))
        start += len(whole)
