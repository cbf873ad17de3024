"""Repeated passages, stand-ins for personal data, and the whole pipeline."""

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from mlyard.llm import common, mixing, surrogates
from tests.conftest import data_dir


# Personal data made up for the test.
LETTER = "Mrs. Jane Miller (jane@home.example.org, +1 (743) 555-3824) wrote to Mr. Smith from 10.1.2.3 about 4785 3805 9239 1139. JANE@home.example.org"


def test_stand_ins_keep_format_and_identity():
    out, n = surrogates.replaced(LETTER, b"k", 6)
    assert n == len(surrogates.entities(LETTER)) == 7 and surrogates.replaced(None, b"k", 6) == (None, 0)
    assert not any(v in out for _, v in surrogates.entities(LETTER))
    shape = lambda t: re.sub(r"\d+", "0", re.sub(r"[^\W\d_]+", "a", t))
    assert [k for k, _ in surrogates.entities(out)] == [k for k, _ in surrogates.entities(LETTER)]
    mails = [v for k, v in surrogates.entities(out) if k == "email"]
    assert len(mails) == 2 and len(set(mails)) == 1
    assert shape(out).count("(0) 0-0") == 1 and out.split()[1] in surrogates.FIRST["latin", "f"]
    assert len({surrogates.permuted(f"{i:04d}", b"k", "card") for i in range(10_000)}) == 10_000


def test_telephone_numbers_keep_only_their_country_code():
    # Numbers made up for the test.
    for number, code in (("+14155550123", "+1"), ("+4915112 345678", "+49"), ("+351212345678", "+351"), ("+1 (415) 555-0123", "+1 ")):
        out, n = surrogates.replaced(f"call {number} now", b"k", 6)
        new = out[5:-4]
        assert n == 1 and new.startswith(code) and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)
        assert sum(a != b for a, b in zip(new, number, strict=True)) > 4
    assert surrogates.replaced("+14155550123", b"k", 6)[0] == re.sub(r"[^+\d]", "", surrogates.replaced("+1 (415) 555-0123", b"k", 6)[0])
    assert surrogates.replaced("+100 points", b"k", 6) == ("+100 points", 0)


def test_names_are_found_again_after_their_title():
    # People made up for the test.
    text = "Mr. John Smith wrote. Smith added that Dr. Jane Doe, Frau Meier and Mme O'Neill left. Mr. Smith and JOHN stayed, Smithson too. Mrs. J. Doe, г-жа Иванова."
    out, n = surrogates.replaced(text, b"k", 6)
    assert n == 9 and not re.search(r"\b(John|JOHN|Smith|Jane|Doe|Meier|O'Neill|Иванова)\b", out)
    new = re.fullmatch(r"Mr\. (\w+) (\w+) wrote\. (\w+) added that Dr\. (\w+) (\w+), Frau \w+ and Mme \w+ left\. Mr\. (\w+) and (\w+) stayed, Smithson too\. Mrs\. [A-Z]\. (\w+), г-жа [Ѐ-ӿ]+\.", out).groups()
    assert new[1] == new[2] == new[5] and new[0].upper() == new[6] and new[4] == new[7] != new[1]
    assert new[0] in surrogates.FIRST["latin", "m"] and new[3] in surrogates.FIRST["latin", "f"]
    assert surrogates.replaced("Smith and Dr. no one", b"k", 6) == ("Smith and Dr. no one", 0)


def test_account_numbers_and_addresses():
    # Numbers made up for the test.
    text = "DE89 3704 0044 0532 0130 00 or ES9121000418450200051332 EUR, 2001:db8::1 at 10:20:30, 123-45-6789, a::b"
    out, n = surrogates.replaced(text, b"k", 6)
    kinds = ["iban", "iban", "ipv6", "ssn"]
    assert n == 4 and [k for k, _ in surrogates.entities(text)] == [k for k, _ in surrogates.entities(out)] == kinds
    assert not any(v in out for _, v in surrogates.entities(text)) and " at 10:20:30, " in out and out.startswith("DE")
    for bits in (8, 16):
        assert len({surrogates.scrambled(i, bits, b"k", "ip") for i in range(1 << bits)}) == 1 << bits


def test_entities_are_tried_only_where_they_can_begin():
    # Made-up personal data, glued together in every order.
    parts = ["joe.x@b.co", "é", "_", " ", ":", "(555) 123-4567", "+49 151 2345678", "1.2.3.4", "fe80:0:a::1", "DE89 3704 0044 0532 0130 00", "٣٤", "г-н Иванов", "Dr. M. Roe", "123-45-6789"]
    for text in map("".join, permutations(parts, 3)):
        places = [*surrogates.beginnings(text)]
        assert places == sorted(places) and {i for i in range(len(text)) if surrogates.ENTITIES.match(text, i)} <= {*places}
    plain = "No entity stands among these plain words, not even in 7 Berlin streets."
    assert [*surrogates.beginnings(plain)] == [plain.index("7")]
    assert surrogates.mentions("") == surrogates.mentions(None) == ([], {})


def test_stand_ins_stay_distinct_in_a_corpus(spark):
    # People made up for the test: more first names than the library has stand-ins for.
    names = [f"{a}{b}" for a in ("Jo", "Ka", "Li", "Mo", "Ne") for b in ("bert", "rick", "nald", "wig", "mund")]
    rows = [(i, f"Mr. {name} Smith came.", "x") for i, name in enumerate(names)] + [(98, "", "y"), (99, None, "z")]
    out = surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, new string"), b"k")
    got = {r["doc_id"]: r for r in out.collect()}
    assert out.columns == ["doc_id", "text", "new", "replaced"] and len(got) == len(rows)
    assert len({got[i]["text"] for i in range(len(names))}) == len(names) and len({got[i]["text"].split()[2] for i in range(len(names))}) == 1
    assert (got[98]["text"], got[98]["replaced"], got[99]["text"], got[99]["new"]) == ("", 0, None, "z")


def test_documents_without_their_personal_data(spark):
    docs = common.table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text").withColumnRenamed("text", "old")
    rows = surrogates.pseudonymous_documents(spark, data_dir("sf0.01")).join(docs, "doc_id").collect()
    hit = [r for r in rows if r["replaced"]]
    assert len(rows) == docs.count() and 20 < len(hit) < len(rows) / 2
    for r in rows:
        found = surrogates.entities(r["old"])
        assert len(found) == r["replaced"] and not any(v in r["text"] for _, v in found)
        assert found or r["text"] == r["old"]


def test_pipeline_on_the_tables(spark):
    docs = common.table(spark, data_dir("sf0.01"), "documents")
    out = corpus_pipeline.run(spark, data_dir("sf0.01"))
    assert set(docs.columns) < set(out.columns)
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()


def test_pipeline_stages_with_missing_and_repeated_ids(spark):
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(20 + i))
    texts = [(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (7, text(3)), (9, text(4)), (8, text(4)), (None, None)]
    rows = [(i, t, "en", f"s{n % 2}", 0, n) for n, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {corpus_pipeline.ROW} long")
    kept = common.stored(corpus_pipeline.one_of_each(spark, docs, ""), "kept")
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([*texts[:4], (8, text(4)), (None, None)], key=str)
    sizes = mixing.word_counts(kept.withColumn("doc_id", F.col(corpus_pipeline.ROW)))
    wanted = sum(r["copies"] for r in mixing.mix(sizes).collect())
    out = corpus_pipeline.mixed(spark, kept, "")
    assert out.count() == wanted and out.groupBy("text", "epoch").count().where("count > 1").isEmpty()
    assert out.where("doc_id is null and text is not null").count() > 0 and corpus_pipeline.ROW not in out.columns
