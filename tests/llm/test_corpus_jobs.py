"""Corpus operators on small rows against plain restatements of what they promise.

All texts here are made up for the tests.
"""

import binascii
import hashlib
import os
import random
import re
import sys
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import functions as F

from notecast.llm import (batches, binary_output, chat_format, components, language, perplexity, permutation_index, pieces,
                          quality_rules, queries, simhash, token_tables, url_filter, window_packing)
from notecast.llm.token_tables import ByteTable, Model, PieceTable, WordTable

DOCS = "doc_id long, text string, lang string, ids string, fingerprint string, kept string, lang_pred string"
WORDS = ("the house stands near a river and its garden grows apples pears plums while old people talk about "
         "weather bread music ships letters winter summer roads bridges markets").split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words=120):
    rng = random.Random(seed)
    text = [rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words)]
    return "\n".join(" ".join(text[i:i + 36]) for i in range(0, words, 36))


ODD = [None, "", " ", "\n\n", "a", "a  b", " a ", "ﬁ\u0301 İΣ.", "<|endoftext|> <|startoftext|>x", "▁ ▁▁a", "\x1c!\x1c",
       "tab\tand\u00a0no-break ", "中文字符 текст", "x" * 5000, prose(1, 6000), prose(2), prose(2)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and extra columns named like results."""
    rows = [(i, t, "en", "1", "f", "k", "l") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1], (None, prose(3), None, None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("kind, name", [(PieceTable, "piece_bpe_32k.model"), (WordTable, "word_bpe_49k.json"),
                                        (ByteTable, "byte_bpe_50k.tiktoken")])
def test_tables_equal_their_tokenizer(kind, name):
    table = Model(kind, tokenizer(name)).table()
    whole = {PieceTable: lambda t: table.model.encode(t),
             WordTable: lambda t: table.model.encode(t, add_special_tokens=False).ids,
             ByteTable: lambda t: table.model.encode_ordinary(t)}[kind]
    rng = random.Random(5)
    alphabet = [*"aB é\n\t.,'s7²ß▁\u0301İΣ中😀<|>\xa0\x1c  .", "<|endoftext|>", "'ll", "  ", " \n"]
    made = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2000)]
    for text in [*made, *filter(None, ODD)]:
        assert table.ids(text).tolist() == whole(text), text


def test_a_table_that_forgets_keeps_its_size(monkeypatch):
    monkeypatch.setattr(token_tables, "MAX_CHUNKS", 600)
    monkeypatch.setattr(token_tables, "KEPT_CHUNKS", 400)
    table = WordTable(Model(WordTable, tokenizer("word_bpe_49k.json")).content)
    most = 1.5 * sys.getsizeof(dict.fromkeys(map(str, range(650))))
    for start in range(0, 4000, 20):
        text = " ".join(f"w{i}" for i in range(start, start + 20))
        assert table.ids(text).tolist() == table.encode(text)
        assert sys.getsizeof(table) < most


def test_pieces_round_trip(docs, no_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = pieces.encode_pieces(docs, tokenizer("piece_bpe_32k.model")).collect()
    texts = dict(enumerate(ODD)) | {None: prose(3)}
    assert len(rows) == docs.count()
    for row in rows:
        ids = model.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, model.decode(ids))
    assert pieces.encode_pieces(no_docs, tokenizer("piece_bpe_32k.model")).count() == 0


def test_language_of_unseen_documents(spark, docs, no_docs):
    speech = {"en": "the weather is good and they were there with that other thing",
              "de": "das wetter ist schön und sie waren nicht dort mit einer anderen sache",
              "es": "el tiempo es bueno y ellos estaban allí con aquella otra cosa según"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words.split(), k=40)), lang)
            for i, (lang, words) in enumerate(list(speech.items()) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(language.language_samples(known.where(~language.held_out()), 20), 10)
    found = language.identify_languages(known, model, ["doc_id", "lang"]).where(language.held_out()).collect()
    assert len(found) == sum(binascii.crc32(str(i).encode()) % 5 == 0 for i in range(len(rows)))
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert {odd[i].lang_pred for i in range(4)} == {"und"} and odd[1].score == 0
    nothing = language.fit_languages(language.language_samples(no_docs))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_statistics_of_texts():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#", "\x1c", "\t"], k=rng.randrange(60)))
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
        assert quality_rules.judge_text(text)[:5] == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(often))


def test_line_rules(docs, no_docs):
    menu = "Home | About | News | Contact | Shop"
    assert quality_rules.judge_text(prose(4))[6]
    *_, kept, clean = quality_rules.judge_text(prose(4) + "\n" + menu + "\nAll rights reserved.")
    assert kept and clean == prose(4)
    assert not quality_rules.judge_text("\n".join(menu.replace("Home", f"Home{i}") for i in range(40)))[6]
    rows = {r.doc_id: r for r in quality_rules.clean_documents(docs).collect()}
    assert rows[0].base_failed and rows[0].n_words == 0 and rows[16].kept
    assert quality_rules.clean_documents(no_docs).count() == 0


def test_notices_and_fragments_of_each_language():
    gone = ["Tous droits réservés.", "POLÍTICA DE COOKIES.", "Alle Rechte vorbehalten.", "Read more.", "Contact us",
            "The council met again on Monday..."]
    stay = ["The blog in question was fine.", "He left.", "\u00abYes!\u00bb", "Notes from a long day at sea",
            "Die Rechte der Arbeiter wurden in jenem Jahr zum ersten Mal in einem Gesetz des Landes genannt."]
    assert quality_rules.judge_text("\n".join(gone + stay))[-1] == "\n".join(stay)


def test_a_text_of_millions_of_characters():
    text = "\n".join(f"Word{i} follows word{i + 1} here." for i in range(60_000))
    words, chars, _, again, repeated, failed, kept, clean = quality_rules.judge_text(text)
    assert (words, again, repeated, failed, kept) == (240_000, 0, 0, False, True) and clean == text
    assert quality_rules.judge_text(text + "\n" + text)[3:6] == (60_000, 480_000, True)


def test_window_cuts_are_cheapest():
    rng = random.Random(7)
    for _ in range(200):
        places = [0, *sorted(rng.sample(range(1, 40), 9)), 40]
        if max(b - a for a, b in zip(places, places[1:])) > 12:
            continue
        prices = [0, *(rng.choice([0, 2, 5]) for _ in places[2:]), 0]

        def cost(cuts):
            sizes = [places[b] - places[a] for a, b in zip(cuts, cuts[1:])]
            return sum(12 - s for s in sizes) + sum(prices[c] for c in cuts) if max(sizes) <= 12 else 10 ** 9

        inner = range(1, len(places) - 1)
        best = min(cost([0, *some, len(places) - 1]) for n in range(10) for some in combinations(inner, n))
        assert cost(window_packing.cut_windows(places, prices, 12)) == best


def test_packed_windows_hold_every_token(docs, no_docs):
    path = tokenizer("word_bpe_49k.json")
    model = tokenizers.Tokenizer.from_file(path)
    texts = dict(enumerate(ODD)) | {None: prose(3)}
    rows = window_packing.pack_documents(docs, path, length=512).collect()
    found, places = Counter(), {}
    by_doc = {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        places.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 4))
        found[row.doc_id] += len(row.ids) // 4
    for doc_id, own in by_doc.items():
        ids = np.array([*model.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[doc_id] == len(ids) * (2 if doc_id == len(ODD) - 1 else 1)
        for row in own:
            assert row.doc_tokens == len(ids)
            assert row.ids == ids[row.start:row.start + len(row.ids) // 4].tobytes()
    for spans in places.values():
        ends = np.cumsum([0, *(size for _, size in sorted(spans))])
        assert [offset for offset, _ in sorted(spans)] == ends[:-1].tolist() and ends[-1] <= 512
    assert window_packing.pack_documents(no_docs, path).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(2)
    for _ in range(100):
        sizes = [rng.randint(1, 20) for _ in range(40)]
        rows = binary_output.best_fit(sizes, 20)
        assert sorted(i for row in rows for i in row) == list(range(40))
        space = []
        for piece in sorted(range(40), key=lambda i: (-sizes[i], i)):
            fits = [s for s in space if s >= sizes[piece]]
            if fits:
                space.remove(min(fits))
            space.append((min(fits) if fits else 20) - sizes[piece])
        assert sorted(20 - sum(sizes[i] for i in row) for row in rows) == sorted(space)


def test_token_matrices_restore_documents(docs, no_docs):
    path = tokenizer("byte_bpe_50k.tiktoken")
    table = Model(ByteTable, path).table()
    assert isinstance(table.model, tiktoken.Encoding)
    tokens = {}
    for row in binary_output.token_matrices(docs, path, length=256).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 256
        for doc_id, start, a, z in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:z].tolist() == list(range(z - a))
            tokens.setdefault(doc_id, {}).setdefault(start, ids[a:z].tolist())
    for doc_id, text in [*enumerate(ODD), (None, prose(3))]:
        joined = [i for start in sorted(tokens[doc_id]) for i in tokens[doc_id][start]]
        assert joined == [*table.model.encode_ordinary(text or ""), 50256]
    assert binary_output.token_matrices(no_docs, path).count() == 0


def test_url_rules(spark):
    urls = {"http://a.example.org/es/1": "example.org/es/", "https://EXAMPLE.org/en/12?x": "example.org/en/1",
            "https://example.org/en/2": "org/", "https://badexample.org/es/": "org/", "x://a.com/de/#f": "com/de/",
            "https://a.com": None, "https://org": None, "no scheme": None, "": None, None: None, "://a.com/fr/": "com/fr/"}
    pages = spark.createDataFrame([*enumerate(urls), (0, next(iter(urls)))], "page_id long, url string").withColumn(
        "rule", F.lit("clash")).withColumn("host", F.lit("clash"))
    rows = url_filter.judge_urls(pages, spark.sql(queries.URL_RULES)).collect()
    assert len(rows) == len(urls) + 1
    blocked = {"example.org/es/", "example.org/en/1", "com/de/"}
    for row in rows:
        rule = list(urls.values())[row.page_id]
        assert (row.rule, row.verdict) == (rule, "block" if rule in blocked else "allow")
    assert {(r.host, r.path) for r in rows if r.page_id in (1, 5, 7, 9)} == {
        ("example.org", "/en/12"), ("a.com", ""), ("", "")}
    assert url_filter.judge_urls(pages.limit(0), spark.sql(queries.URL_RULES)).count() == 0
    assert url_filter.judge_urls(pages, spark.sql(queries.URL_RULES).limit(0)).where("rule IS NOT NULL").count() == 0


def test_urls_against_trying_every_rule(spark, monkeypatch):
    """Short hashes of one digit make most rules candidates that only the full digest rejects."""
    monkeypatch.setattr(url_filter, "SHORT_HASH", 1)
    rng = random.Random(5)
    hosts = ["org", "a.org", "b.a.org", "ba.org", "com", "a.com", "", "a..org"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/é/", "/X"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts if h for p in paths[1:] if rng.random() < 0.6]
    urls = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "z", "?q=/x/", "#/x")]

    def plain(url):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *(max(fits)[3:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == dict(enumerate(map(plain, urls)))
    assert len(got) == len(urls)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 3)  # small cells, so that meetings are split
    rng = random.Random(8)
    texts = [prose(i, 300) for i in range(12)]
    for _ in range(40):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "One", "one", "one two", texts[0]]
    made = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts, 100)}
    roots = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(made).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == roots
    kept = simhash.drop_near_duplicates(made.union(made)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(roots.values()))
    assert simhash.near_duplicates(made.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_meeting_fingerprints_are_not_gathered_on_the_driver(spark):
    distinct = batches.staged(spark.range(100).withColumnRenamed("id", "fingerprint"))
    plan = executed(simhash.fingerprint_links(distinct))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_marked_documents_are_not_gathered_on_the_driver(spark):
    made = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    assert re.search(r"SortMergeJoin \[fingerprint#\d+L\], \[fingerprint#", executed(simhash.near_duplicates(made)))


def test_long_chains_form_one_component(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.root for r in components.component_roots(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def plain_chance(gram, counts):
    """Interpolated modified Kneser-Ney by its definition; ``counts`` has a table for each length from 1 on."""
    if not gram:
        return 1 / perplexity.CHARACTERS
    lower = plain_chance(gram[1:], counts)
    table = counts[len(gram)]
    n = [sum(c == k for c in table.values()) for k in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
    taken = [0] + [min(k, max(0, k - (k + 1) * share * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)]
    after = [c for other, c in table.items() if other[:-1] == gram[:-1]]
    if not after:
        return lower
    count = table.get(gram, 0)
    return (count - taken[min(count, 3)] + sum(taken[min(c, 3)] for c in after) * lower) / sum(after)


def test_surprise_equals_the_plain_model(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", 300)  # several chunks and shards
    monkeypatch.setattr(perplexity, "SHARD_BYTES", 400)
    rng = random.Random(8)
    # Made-up texts of few letters; some hold characters that share a code.
    texts = ["".join(rng.choices("aab cé\n中", k=rng.randrange(1, 60))) for _ in range(60)] + ["", None, "x"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in perplexity.text_surprise(made, labels, ["doc_id"]).collect()}
    assert len(rows) == len(texts) and rows[60].surprise is None and rows[61].length == 0
    tables = []
    for half in (0, 1):
        counts = {5: Counter(("\n" * 4 + texts[i])[at:at + 5] for i in range(40) if rows[i].text_key & 1 == half
                             for at in range(len(texts[i])))}
        for length in (4, 3, 2, 1):
            counts[length] = Counter(gram[1:] for gram in counts[length + 1])
        tables.append(counts)
    for i, text in enumerate(texts):
        if text:
            costs = [-np.log(plain_chance(("\n" * 4 + text)[at:at + 5], tables[1 - (rows[i].text_key & 1)]))
                     for at in range(len(text))]
            assert abs(rows[i].surprise - np.mean(costs)) < 1e-3


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    for size in (0, 1, 1000):
        for values in (np.sort(rng.integers(0, 1 << 60, size)), rng.integers(0, 50, size)):
            assert np.array_equal(perplexity.unpack(perplexity.pack(values)), values)


def test_model_tells_capitals_and_letters_apart(spark):
    """Texts that differ from trusted ones only in which capitals or accented letters they use."""
    def shifted(text):  # made-up junk: every capital and accented letter becomes another one
        return text.translate({ord(a): b for a, b in zip("THEÀÉÖ", "XQZÈÍÞ")})

    texts = [prose(i).replace("the", "THE").replace("a", "À").replace("e", "É").replace("o", "Ö") for i in range(20)]
    made = spark.createDataFrame([*enumerate(texts), *((i + 20, shifted(t)) for i, t in enumerate(texts))],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.surprise for r in perplexity.text_surprise(made, labels, ["doc_id"]).collect()}
    assert min(found[i] for i in range(20, 40)) > 2 * max(found[i] for i in range(20))


def test_debris_is_surprising(spark, docs, no_docs):
    debris = "### KJQ%%% xx| zq| &&&7 " * 30
    rows = [(i, prose(i), "en") for i in range(60)] + [(60, debris, "en"), (61, None, "en"), (62, prose(62), None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(60, 1, 0), (60, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.judge_quality(made, labels).collect()}
    assert kept == {i: i not in (60, 61) for i in range(63)}
    assert perplexity.judge_quality(no_docs, labels).count() == 0
    assert perplexity.judge_quality(docs, labels.limit(0)).where("kept").count() == docs.where("text != ''").count()


def test_few_chunks_of_text_reach_python_at_once(spark, docs, monkeypatch):
    setting, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", []

    def watched(df):
        sizes.append(int(spark.conf.get(setting)))
        return batches.staged(df)

    before = spark.conf.get(setting)
    monkeypatch.setattr(perplexity, "staged", watched)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert perplexity.judge_quality(docs, labels).count() == docs.count()
    assert sizes and max(sizes) < perplexity.CHUNK_BYTES and spark.conf.get(setting) == before


def test_packing_gets_few_texts_at_once(spark, monkeypatch):
    """However many texts a partition has, the JVM and a worker hold a few megabytes of them."""
    import corpus_pipeline

    def sizes(docs, tokenizer_path):
        def pack(parts):
            for part in parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (part.num_rows, 0)] + [pa.array([b""])]
                    + [pa.array([x]) for x in (part.column("text").nbytes, 0, 0)],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        return docs.mapInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")

    monkeypatch.setattr(window_packing, "pack_documents", sizes)
    made = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    found = corpus_pipeline.pack_sequences(spark, made, "").agg(F.sum("doc_id"), F.max("doc_tokens")).first()
    assert found[0] == 6000 and found[1] < 2 * batches.BATCH_BYTES


def test_limits_of_quality_need_no_further_workers(spark, docs):
    """Rows that Python hands to Spark as a list are converted by a second set of worker processes."""
    labels = spark.createDataFrame([(15, 1, 0), (16, 1, 0)], "doc_id long, quality int, toxic int")
    assert "ExistingRDD" not in executed(perplexity.judge_quality(docs, labels))


def test_quality_work_frees_tokenizer_tables(spark, docs):
    """Whatever packing leaves in worker processes is gone once texts are judged there."""
    def held(rows):
        from notecast.llm import token_tables

        for _ in rows:
            pass
        yield pa.RecordBatch.from_arrays([pa.array([token_tables._table.cache_info().currsize])], ["tables"])

    dealt = docs.select("doc_id", "text", "lang").repartition(64)
    assert window_packing.pack_documents(dealt, tokenizer("word_bpe_49k.json")).count() > 0
    workers = spark.range(0, 64, 1, 64)
    assert workers.mapInArrow(held, "tables long").where("tables > 0").count() > 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert perplexity.judge_quality(dealt, labels).count() == docs.count()
    assert workers.mapInArrow(held, "tables long").where("tables > 0").count() == 0


def test_limits_are_quantiles_on_both_sides(spark):
    # Made-up scores: trusted documents spread evenly from 1 to 2.
    known = spark.range(10_001).select(F.lit("en").alias("lang"), F.col("id").alias("text_key"),
                                       F.lit(100).alias("length"), (1 + F.col("id") / 10_000).alias("surprise"))
    (lang, center, low, high), _ = perplexity.language_limits(known)
    reach = 100 ** perplexity.LENGTH_POWER
    assert lang == "en" and np.allclose([center + low / reach, center + high / reach], [1.001, 1.999], atol=0.02)


def test_limits_of_a_language_with_copies_of_one_text(spark):
    # Made-up scores: many English texts, and one German text in many copies.
    rows = [("en", i, 100, 1 + i / 1000) for i in range(1000)] + [("de", -1, 100, 1.5)] * 500
    known = spark.createDataFrame(rows, "lang string, text_key long, length long, surprise double")
    limits = {lang: (center + low / 100 ** 0.25, center + high / 100 ** 0.25)
              for lang, center, low, high in perplexity.language_limits(known)[:-1]}
    assert limits["de"][0] < 1.1 and limits["de"][1] > 1.9


def test_role_repair_is_cheapest_and_legal(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "STRETCH", 3)  # several stretches per conversation
    rng = random.Random(4)
    talks = [[rng.choice(["user", "assistant", "system", "tool", None]) for _ in range(rng.randint(1, 7))]
             for _ in range(40)]
    rows = [(c, t, role, f"c{c}t{t} <|end|>") for c, talk in enumerate(talks) for t, role in enumerate(talk)]
    rows += [rows[0], (None, None, None, None)]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {}
    for r in chat_format.format_conversations(made).orderBy("stretch", "place").collect():
        out.setdefault(r.conv_id, []).append(r)
    assert set(out) == {None, *range(40)}
    price = {"keep": 0, "merge": chat_format.MERGE, "insert": chat_format.INSERT}
    for c, talk in enumerate(talks):
        turns = [r for r in out[c] if r.turn is not None]
        assert [r.turn for r in turns] == list(range(len(talk)))
        text = "".join(r.text for r in out[c])
        roles = [part.split("|>")[0] for part in text.split("<|")[1:] if not part.startswith("end")]
        body = roles[1:] if roles[0] == "system" else roles
        assert body == [("user", "assistant")[i % 2] for i in range(len(body))] and text.count("<|end|>") == len(roles)
        given = [chat_format.ROLES.get(r) for r in talk]
        spent = sum(price.get(r.way, 0) for r in out[c]) + sum(
            chat_format.NAME_UNKNOWN if g is None else chat_format.RELABEL
            for g, r in zip(given, turns) if g is None or chat_format.NAMES[g] != r.role)
        least = {chat_format.START: 0}
        for role in given:
            least = {into: min(cost + chat_format.step(state, role, into)[0] for state, cost in least.items())
                     for into in (1, 2, 3)}
        assert spent == min(least.values())
    assert chat_format.format_conversations(made.limit(0)).count() == 0


def test_stretches_hold_few_rows_whatever_their_turns(spark):
    # Made-up turns: many rows share one conversation and eight turn numbers, others have no number.
    rows = [(c, i % 8 if c else None, ("user", "assistant")[i % 2], f"text {i:04}") for c in (None, 0, 1)
            for i in range(1000)]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    out = chat_format.format_conversations(made).where("way != 'insert'").orderBy("stretch", "place").collect()
    assert max(Counter((r.conv_id, r.stretch) for r in out).values()) <= chat_format.STRETCH
    for c in (None, 0, 1):
        found = [next(part for part in r.text.split("\n") if part.startswith("text")) for r in out if r.conv_id == c]
        assert found == [text for *_, text in sorted((r[1] or 0, r[2], r[3]) for r in rows if r[0] == c)]


def test_nearest_vectors_find_most_of_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[2000:2600] = vectors[40]  # a crowd of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] * 16), (5060, [float("nan")] * 16), (5080, [1.0]), (5100, [])]
    made = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>").repartition(4)
    is_query = F.col("vec_id") % 20 == 0
    found = {}
    for r in permutation_index.nearest_vectors(made, is_query).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert list(found) == list(range(0, 3000, 20))
    exact = vectors.astype(float)
    hits = 0
    for q, own in found.items():
        scores = (exact * exact[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(order))
    assert hits / (20 * len(found)) > 0.9
    crowd = [r.vec_id for r in found[40] if r.score == found[40][-1].score or 2000 <= r.vec_id < 2600]
    assert crowd and crowd == list(range(2000, 2000 + len(crowd)))
    few = permutation_index.nearest_vectors(made.where("vec_id < 5"), is_query).collect()
    assert len(few) == 4
    assert permutation_index.nearest_vectors(made.limit(0), is_query).count() == 0


def test_stages_keep_columns_and_good_documents(spark, docs, no_docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(16, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows, most in ((docs, 2), (no_docs, 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            assert rows.columns == docs.columns
        assert rows.where("doc_id IN (15, 16)").count() == min(most, 1)
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()


def test_queries_on_tables(spark, sf001):
    digests = queries.piece_digests(spark, sf001).first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("doc_id") == digests.doc_id).first().text
    assert digests.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(30)] + [(None, [99.0, 1.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = permutation_index.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (0, 3), (20, 29), (20, 28), (20, 27)]


def test_unnumbered_turns_are_all_kept(spark):
    # Made-up turns: the same answer twice without a number, and a numbered turn delivered twice.
    rows = [(1, None, "user", "ok"), (1, None, "user", "ok"), (1, 3, "assistant", "fine"), (1, 3, "assistant", "fine")]
    made = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, place int")
    found = [r for r in chat_format.format_conversations(made).orderBy("stretch", "place").collect() if r.way != "insert"]
    assert [r.way for r in found] == ["keep", "merge", "keep"]
    assert "".join(r.text for r in found).count("ok") == 2


def test_role_repair_equals_trying_all_roles(spark):
    def price(given, roles):
        """The cost of giving turns these roles, from the rules alone; None if they cannot follow each other."""
        total, latest = 0, None
        for old, new in zip(given, roles):
            total += 0 if old == new else 4 if old in ("system", "user", "assistant") else 1
            legal = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
            if new not in legal[latest]:
                if new == latest:
                    total += 2
                elif any(new in legal[between] for between in legal[latest]):
                    total += 3
                else:
                    return None
            latest = new
        return total

    rng = random.Random(9)
    talks = [[rng.choice(["user", "assistant", "system", "tool"]) for _ in range(rng.randint(1, 5))] for _ in range(40)]
    made = spark.createDataFrame([(c, t, role, "x") for c, talk in enumerate(talks) for t, role in enumerate(talk)],
                                 "conv_id long, turn long, role string, text string")
    spent = Counter()
    for r in chat_format.format_conversations(made).collect():
        old = talks[r.conv_id][r.turn] if r.turn is not None else None
        spent[r.conv_id] += {"insert": 3, "merge": 2}.get(r.way, 0)
        if old and old != r.role:
            spent[r.conv_id] += 1 if old == "tool" else 4
    for c, talk in enumerate(talks):
        assert spent[c] == min(filter(lambda x: x is not None, (
            price(talk, roles) for roles in product(["system", "user", "assistant"], repeat=len(talk)))))
