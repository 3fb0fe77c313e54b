"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, names and credentials here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from airshed.llm import (bpe, embeddings, fingerprints, infill, language, linking, near_duplicates, packing, phrases,
                         quality, queries, secrets, token_counts, toxicity, warc)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, ids string, key int, score string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh'é") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd rows: nulls, empty and long texts, ties, repeated rows and repeated ids."""
    own = [None, "", " ", "\n\t ", "x", "It's  a test.\n\n  <|endoftext|> 12 345!", "日本語" * 40, "é ẞ İ Σ ok",
           "ab" * 2500, prose(1, 900), prose(2, 40), prose(2, 40), prose(2, 39) + " end"]
    return list(enumerate(own)) + [(4, "x"), (4, "another text"), (None, "no id"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], COLUMNS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def library(path):
    out = Tokenizer.from_file(path)
    out.no_truncation()
    out.no_padding()
    return out


def test_ids_and_texts_match_the_library(docs, texts):
    lib = library(VOCABULARY)
    want = []
    for i, t in texts:
        ids = lib.encode(t or "", add_special_tokens=False).ids
        want.append((i, len(ids), bytearray(np.array(ids, "<u4").tobytes()), lib.decode(ids, skip_special_tokens=False)))
    for leaf in (bpe.LEAF, 100):
        assert rows(bpe.decode(bpe.encode(docs, VOCABULARY, leaf), VOCABULARY)) == sorted(want, key=repr)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aabels't  \n!.1é日-<|>endoftx"), max_size=160), st.integers(1, 40))
def test_joined_parts_equal_the_undivided_text(text, leaf):
    codec = bpe.codec(VOCABULARY)
    parts = [codec.encode(text[i:i + leaf]) for i in range(0, len(text), leaf)] or [codec.encode("")]
    assert codec.join_all(parts).tolist() == codec.encode(text).tolist()


def test_token_counts_match_the_library(docs, texts):
    lib = library(WORDS)
    want = [(i, len((t or "").encode()), len(lib.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    for chunk in (token_counts.CHUNK_BYTES, 1):
        assert rows(token_counts.count_tokens(docs, WORDS, chunk)) == sorted(want, key=repr)


def test_pieces_cover_each_document_once(docs, texts):
    lib, ids = library(VOCABULARY), defaultdict(list)
    for i, t in texts:
        ids[i].append(np.array(lib.encode(t or "", add_special_tokens=False).ids + [0], "<u4"))
    pieces, sequences, covered = packing.pack(docs, VOCABULARY, 64).collect(), defaultdict(list), defaultdict(int)
    for p in pieces:
        assert any(len(x) == p.doc_tokens and zlib.crc32(x[p.start:p.start + p.length].tobytes()) == p.ids_crc32
                   for x in ids[p.doc_id])
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id] += p.length
    assert covered == {i: sum(map(len, x)) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 64 and end & (end - 1) == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edited_texts_and_fingerprints(spark):
    own = ["", "a", "abc", prose(5, 300), prose(6, 200), prose(5, 300), None, "ab" * 400]
    found = {r.doc_id: r for r in fingerprints.compare_with_next(
        spark.createDataFrame([(i * 3, t) for i, t in enumerate(own)], "doc_id long, text string")).collect()}
    for i, t in enumerate(own):
        t, after = t or "", own[(i + 1) % len(own)] or ""
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        row = found[i * 3]
        assert (row.n_chars, row.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert found[9].fingerprint == found[15].fingerprint != found[12].fingerprint
    assert found[9].near_edited > 0.2 > found[9].near_next


def test_equal_passages_share_names_at_any_offset():
    passage = fingerprints._points(prose(7, 200))
    shifted = np.concatenate([fingerprints._points("some other beginning, "), passage])
    (a, _), (b, _) = fingerprints.names([passage]), fingerprints.names([shifted])
    assert len(set(a) & set(b)) > 0.8 * len(set(a))


def brute_components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(spark):
    base, rng, own = prose(11, 120).split(), random.Random(3), []
    for k in range(40):
        words = list(base if k % 2 else prose(k, 60).split())
        for _ in range(k // 8):
            words[rng.randrange(len(words))] = "edit"
        own.append(" ".join(words))
    own += [None, "", " \n", "one two", "ONE  two", "one two three", own[1].upper()]
    sets = []
    for t in own:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for b in range(len(own)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = brute_components(len(own), links)
    df = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    assert rows(near_duplicates.near_duplicates(df)) == sorted(
        [(i, len(sets[i]), root[i], root[i] == i) for i in range(len(own))], key=repr)


def test_one_near_duplicate_stays_even_if_they_share_an_id(spark):
    own = [(i, prose(21, 200) + f" end{k}") for i in (None, 7) for k in range(3)] + [(7, prose(22, 90)), (None, prose(23, 90))]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(own, "doc_id long, text string"), "").collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} > set(own[-2:])


def test_large_buckets_are_dealt_out_whole(spark):
    members = spark.range(50).selectExpr("id as node", "id % 2 as bucket")
    found = defaultdict(set)
    for r in linking.units(members, block=8).collect():
        found[r.bucket, r.i, r.j].add((r.node, r.own))
    met = defaultdict(int)
    for (_, i, j), nodes in found.items():
        for a, own_a in nodes:
            for b, own_b in nodes:
                if a < b and (i == j or own_a != own_b):
                    met[a, b] += 1
    assert met == {(a, b): 1 for b in range(50) for a in range(b % 2, b, 2)}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 180)]
    found = dict(map(tuple, linking.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 180)}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal((6, 16))
    own = [(centre[i % 6] + 0.06 * (i // 6) * rng.standard_normal(16)).tolist() for i in range(90)]
    own += [own[0], own[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    unit = [np.array(v) / np.linalg.norm(v) if i < 92 else None for i, v in enumerate(own)]
    links = [(a, b) for b in range(92) for a in range(b) if unit[a] @ unit[b] >= 0.95]
    root, n = brute_components(len(own), links), [0] * len(own)
    for a, b in links:
        n[a] += 1
        n[b] += 1
    df = spark.createDataFrame(list(enumerate(own)), "vec_id long, embedding array<double>")
    assert rows(embeddings.linked_vectors(df)) == sorted(
        [(i, n[i], root[i], root[i] == i) for i in range(len(own))], key=repr)


def test_archive_gives_back_every_page(spark, scratch):
    pages = [(5, "http://a.example/\nx", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None), (9, "u", ""), (7, "v", "z\r\n\r\ny")]
    archive = warc.Archive(spark, scratch)
    archive.write(spark.createDataFrame(pages, "page_id long, url string, html string"))
    first = {"<p>é</p>": 3, "": 4, "z\r\n\r\ny": 7}
    want = []
    for i, _, html in pages:
        data, head = (html or "").encode(), first[html or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if head == i else "revisit", None if head == i else head))
    assert rows(archive.pages()) == sorted(want, key=repr)
    for r in archive.records().collect():
        header, block = r.record.encode().split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block)
    assert archive.table("payloads").count() == 3


def test_secrets_need_their_other_part(spark):
    weak, user = "Zx9" + "aB3dE5" * 6, "username = someone"
    own = [f"é token: 'abcdefgh12345' AKIA{'Q7' * 8} {'0af' * 6}", f"{user} then {weak}", f"{user}{' .' * 300}{weak}",
           weak, "token: secret: abcdefghijklmnop", None, "", f"{user} then {weak}"]
    found = {r.doc_id: r for r in secrets.scan(
        spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")).collect()}
    assert [(own[0][p.start:p.end]) for p in found[0].strong] == ["token: 'abcdefgh12345", "AKIA" + "Q7" * 8, "0af" * 6]
    assert [len(found[i].spans) for i in range(1, 8)] == [2, 0, 0, 0, 0, 0, 2]
    clean = {r.doc_id: r.text for r in secrets.redact(
        spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")).collect()}
    assert clean[1] == "[REDACTED] then [REDACTED]" and clean[5] is None and clean[2] == own[2]
    assert clean[0] == "é [REDACTED]' [REDACTED] [REDACTED]"


def test_a_secret_directly_after_its_name_is_found(spark):
    # Made up for the test.
    own = f"AWS_ACCESS_KEY_ID=AKIA{'Q7' * 8}\nAWS_SECRET_ACCESS_KEY={'wJ4/aB3+xY' * 4}\nREGION=x"
    clean = secrets.redact(spark.createDataFrame([(1, own)], "doc_id long, text string")).first().text
    assert clean == "AWS_ACCESS_KEY_ID=[REDACTED]\nAWS_SECRET_ACCESS_KEY=[REDACTED]\nREGION=x"


def test_short_assigned_secrets_need_their_other_part(spark):
    # Made up for the test.
    own = ["user=admin password=hunter2 postgres://db.example/x", "user=admin password='p4$s!é'", "password=hunter2",
           f"password=hunter2{' .' * 300}user=admin"]
    df = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(df).collect()}
    assert clean == {0: "[REDACTED] [REDACTED] [REDACTED]", 1: "[REDACTED] [REDACTED]'", 2: own[2], 3: own[3]}
    assert not any(r.strong for r in secrets.scan(df).collect())


def test_languages_of_held_out_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"))
    held = language.identify(docs, model).where("doc_id % 2 = 1").join(docs.select("doc_id", "lang"), "doc_id")
    assert held.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}


def test_languages_of_long_texts(spark):
    # Three made-up languages of the same letters, which differ in how frequent each one is.
    letters, weights = "abcdefghijklmnopqrstuvwxyz ", {k: np.random.default_rng(k).dirichlet([2] * 27) for k in range(3)}

    def text(k, seed, n):
        return "".join(random.Random(seed).choices(letters, weights[k], k=n))

    taught = [(i, text(i % 3, i, 300 if i % 5 else 100_000), str(i % 3)) for i in range(240)]
    model = language.train(spark.createDataFrame(taught, "doc_id long, text string, lang string"))
    held = [(i, text(i % 3, 1000 + i, 400_000)) for i in range(9)]
    found = language.identify(spark.createDataFrame(held, "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: str(i % 3) for i in range(9)}


def test_language_stage_drops_what_resembles_no_language(spark, small):
    docs = spark.read.parquet(f"{small}/../sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test.
    junk = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=2000))
    added = spark.createDataFrame([(-1, junk, None), (-2, "12 !?", None)], docs.schema)
    lettered = docs.where("text rlike '\\\\p{L}'")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.union(added), small).collect()}
    assert kept == {r.doc_id for r in lettered.collect()}
    unlabelled = docs.union(added).selectExpr("doc_id", "text", "string(null) as lang")
    assert corpus_pipeline.known_language(spark, unlabelled, small).count() == lettered.count() + 1


def test_quality_of_held_out_texts(spark):
    texts = [prose(i, 60) if i % 2 else re.sub(" ", "### ", prose(i, 60)) for i in range(400)]
    model = quality.fit([t.encode() for t in texts[:300]], [i % 2 for i in range(300)])
    odd = [(i, t) for i, t in enumerate(texts[300:])] + [(200, None), (201, ""), (202, "word " * 50_000)]
    score = {r.doc_id: r.score for r in quality.rate(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert np.mean([(score[i] >= 0.5) == i % 2 for i in range(100)]) > 0.95
    assert all(0 <= s <= 1 for s in score.values())


def test_quality_is_learned_from_long_texts(spark):
    long = [prose(i, 5000) if i % 2 else re.sub(" ", "### ", prose(i, 5000)) for i in range(60)]
    assert min(map(len, long)) > quality.TRAIN_BYTES
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    model = quality.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    held = [prose(i, 5000) if i % 2 else re.sub(" ", "### ", prose(i, 5000)) for i in range(100, 120)]
    assert [p >= 0.5 for p in model.score([t.encode() for t in held])] == [i % 2 == 1 for i in range(20)]
    sizes = docs.select(quality._bounded(docs.text)).toPandas().iloc[:, 0].map(lambda t: len(t.encode()))
    assert 0.9 * quality.TRAIN_BYTES < sizes.min() and sizes.max() < 1.1 * quality.TRAIN_BYTES


@pytest.mark.parametrize("job", [
    lambda d: bpe.decode(bpe.encode(d, VOCABULARY), VOCABULARY), lambda d: token_counts.count_tokens(d, WORDS),
    lambda d: packing.pack(d, VOCABULARY), fingerprints.compare_with_next, near_duplicates.near_duplicates,
    secrets.scan, secrets.redact, lambda d: language.identify(d, language.train(d.selectExpr("*", "text as lang"))),
    infill.fill_in_middle, lambda d: phrases.collocations(d.selectExpr("*", "text as lang")),
    lambda d: toxicity.rate(d, toxicity.train(d, d.selectExpr("doc_id", "int(text) as toxic"),
                                              language.train(d.selectExpr("*", "text as lang")))),
    lambda d: quality.rate(d, quality.train(d, d.selectExpr("doc_id", "int(text) as quality")))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_odd_rows_pass_through_every_operator(docs, texts):
    for job in (near_duplicates.near_duplicates, secrets.scan, fingerprints.compare_with_next, secrets.redact):
        assert job(docs).count() == len(texts)


def test_each_text_is_rated_by_itself():
    texts = [prose(i, 1 + i * 7 % 90).encode()[:i * 13 % 500] for i in range(60)]
    model = quality.fit(texts, [i % 2 for i in range(60)], epochs=2)
    alone = [model.score([t])[0] for t in texts]
    assert np.allclose(model.score(texts), alone, atol=1e-5)
    assert np.allclose(model.score(texts[::-1])[::-1], alone, atol=1e-5)
    words = toxicity.word_ids(texts)
    rude = toxicity.fit(words, [i % 2 for i in range(60)], epochs=1)
    assert np.allclose(rude.raw_scores(words[::-1])[::-1], [rude.raw_scores([w])[0] for w in words], atol=1e-5)


def test_number_forms_are_no_letters():
    assert [language.lettered(t) for t in ("²", "½ ①", "Ⅷ 12", "", "Ⅷ é", "日")] == [False] * 4 + [True] * 2


def test_many_languages_share_the_bounds(spark):
    taught = [(i, prose(i, 8), f"l{i % 200}") for i in range(400)]
    docs = spark.createDataFrame(taught, "doc_id long, text string, lang string")
    model = language.train(docs, landmarks=64)
    assert len(model.languages) == 200 and len(model.landmarks) <= language.LANDMARKS_ALL


def test_vectors_meet_few_others_at_any_number():
    def met(n):
        grid = embeddings.Grid.of(n)
        return n * n * embeddings.RATES[grid.cell][1] ** grid.points * grid.tables

    assert all(met(4 * n) <= 5 * max(met(n), n * embeddings.MET) for n in (10**k for k in range(3, 9)))
    rng = np.random.default_rng(1)
    a, t = rng.standard_normal((2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    t -= (t * a).sum(1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * t / np.linalg.norm(t, axis=1, keepdims=True)
    for n in (1000, 50_000, 10**6):
        grid = embeddings.Grid.of(n)
        assert (embeddings.cell_keys(a, grid) == embeddings.cell_keys(b, grid)).any(axis=1).mean() > 0.99


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults in two made-up languages.
    bad = {"x": ["zonk", "zonkish"], "y": ["vrul"]}
    own = []
    for i in range(700):
        lang, words = "xy"[i % 2], prose(i, 40).replace("h", "xy"[i % 2]).split()
        if i % 5 == 0:
            words[i % 40] = random.Random(i).choice(bad[lang]).upper() + "!"
        own.append((i, " ".join(words), lang, int(i % 5 == 0)))
    docs = spark.createDataFrame(own, "doc_id long, text string, lang string, toxic int")
    taught = docs.where("doc_id < 500")
    model = toxicity.train(docs, taught.select("doc_id", "toxic"), language.train(taught))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 90_000), (-4, prose(1, 9000) + " zonk")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.rate(docs.where("doc_id >= 500").select("doc_id", "text").union(odd), model).collect()}
    assert np.mean([(score[i] >= 0.5) == t for i, _, _, t in own[500:]]) > 0.97
    assert score[-4] >= 0.5 > max(score[-1], score[-2], score[-3])


def test_every_labelled_text_teaches_toxicity(spark):
    # Made-up insults, each in 8 of 10,000 toxic texts: a word needs several texts to be learned.
    rude = [f"zonk{'abcdefghijklmnopqrstuvwxyz'[k]}" for k in range(20)]
    own = [(i, f"{prose(i, 3)} {rude[i // 16] if i % 2 and i < 320 else ''}", i % 2) for i in range(20_000)]
    docs = spark.createDataFrame(own, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs, language.train(docs.selectExpr("*", "'x' as lang").limit(9)))
    assert np.mean([model.known[w[0, 0]] for w in toxicity.word_ids([t.encode() for t in rude])]) > 0.8


def test_middles_move_to_the_end_and_back(spark, docs, texts):
    own = texts + [(50, "a\n\nb\n" * 3), (51, "has <S> inside\n"), (52, "\n"), (53, "é" * 99 + "\nü\n" + "x" * 300)]
    df = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in own], COLUMNS)
    for size in (infill.FRAME, 7):
        found = infill.fill_in_middle(df, size=size).collect()
        assert sorted((str(r.doc_id), infill.restored(r.output, r.form).decode()) for r in found) == sorted(
            (str(i), t or "") for i, t in own)
        for r in found:
            new, lines = b"".join(infill.streamed(r.output)).decode(), 0
            assert infill.digest(r.output) == hashlib.sha256(new.encode()).hexdigest()
            if r.form == infill.PLAIN:
                assert r.prefix_chars is None and (not new or "<S>" in new)
                continue
            text = infill.restored(r.output, r.form).decode()
            cuts = [0, *(m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text))]
            assert r.n == len(cuts) - 1 and {r.prefix_chars, r.prefix_chars + r.middle_chars} <= set(cuts)
            p, m = text[:r.prefix_chars], text[r.prefix_chars:][:r.middle_chars]
            s = text[len(p + m):]
            assert new == (f"<P>{p}<S>{s}<M>{m}" if r.form == infill.PSM else f"<S>{s}<P>{p}<M>{m}")


def test_collocations_match_counting_all_phrases(spark, monkeypatch):
    rng, own = random.Random(4), []
    for i in range(120):
        words = [rng.choice("a b c d E é f,  g. h".split(" ")) for _ in range(rng.randint(0, 80))]
        own.append((i, " ".join(words) + "\t" + "New York City! " * (i % 4), rng.choice(["x", None])))
    own += [(0, None, "x"), (1, "", "lone"), own[3], own[3]]
    counts, total, want = defaultdict(lambda: defaultdict(int)), defaultdict(int), []
    for _, text, lang in own:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                for j in range(len(words) - k + 1):
                    counts[lang or "und"][tuple(words[j:j + k])] += 1
    for lang, f in counts.items():
        rows_, often = [], {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        for p, a in often.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 2 * b >= a for q, b in often.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows_.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows_)[:30])]
    df = spark.createDataFrame(own, "doc_id long, text string, lang string")
    assert want and rows(phrases.collocations(df, top=30)) == sorted(want, key=repr)
    # Tries that hold few words spill often, and the counts stay the same.
    runs = list(phrases.spilled([(t or "").encode() for _, t, _ in own], 4))
    monkeypatch.setattr(phrases, "TRIE_WORDS", 50)
    small = list(phrases.spilled([(t or "").encode() for _, t, _ in own], 4))
    for part in range(4):
        for words in (True, False):
            both = [phrases._merged(words, [(r, n) for w, p, _, r, n in found if (w, p) == (words, part)], 10)
                    for found in (runs, small) if any((w, p) == (words, part) for w, p, *_ in found)]
            assert not both or sorted(zip(*both[0].values()), key=repr) == sorted(zip(*both[1].values()), key=repr)


COLUMNS_OF = {
    queries.bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.predicted_languages: "doc_id held_out lang_pred score",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.token_totals: "doc_id n_bytes n_tokens over_limit",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.infilled_documents: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
}


@pytest.mark.parametrize("query", COLUMNS_OF, ids=lambda q: q.__name__)
def test_queries_return_each_document_once(spark, small, query):
    found = query(spark, small)
    assert found.columns == COLUMNS_OF[query].split()
    ids = [r[0] for r in found.select("doc_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect())


def test_pipeline_packs_what_its_stages_keep(spark, small):
    packed = corpus_pipeline.run(spark, small).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    ids = {r[0] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert {r[0] for r in packed} < ids and len(packed) > len(ids) / 3
    assert all(r[1] == r[2] for r in packed)


def test_least_score_counts_every_labelled_text(spark):
    class Model:
        languages = ["xa", "xb"]

        def predicted(self, texts):
            return ["xa"] * len(texts), np.array([float(t.split()[1]) for t in texts])

    docs = spark.range(2000).selectExpr("id as doc_id", "concat('x ', 0.6 + id / 10000) as text", "'xa' as lang")
    reached = np.quantile(0.6 + np.arange(2000) / 10000, 0.01)
    assert abs(language.least_score(Model(), docs) - (0.5 + 0.25 * (reached - 0.5))) < 1e-9
    assert language.least_score(Model(), docs.where("false")) == 0.5
