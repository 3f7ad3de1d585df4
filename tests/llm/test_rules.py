"""Secrets, quality, licences, source mixing and toxicity on texts made up for the tests."""

import base64
import json
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.licenses import KNOWN_TEXTS, find_licenses
from fleetlens.llm.mixing import mix_sources, whole_copies
from fleetlens.llm.quality import quality_verdicts
from fleetlens.llm.secrets import secrets, spans
from fleetlens.llm.toxicity import toxicity, train


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


# Not real keys: the right structure around constant bytes.
RSA_SHAPED = der(0x30, der(2, b"\0") + b"".join(der(2, b"\x11" * n) for n in (64, 3, 64, 32, 32, 32, 32, 32)))
WRAPPED = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86")) + der(4, RSA_SHAPED))


def found(text):
    return [(kind, text[start:end]) for kind, start, end in spans(text)]


def test_patterns_follow_leftmost_matches():
    # Made-up credentials.
    assert found('é Token = "abcdefghijkl" x') == [("assign", 'Token = "abcdefghijkl')]
    assert found("token: secret=\"abcdefghijklm\"") == []  # the first match takes "secret=", which is too short
    assert found("AKIAABCDEFGHIJKLMN and AKIASHORT") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert found("xg0123456789abcdefZ") == [("hex", "0123456789abcdef")]
    assert found("ſecret=abcdefghijklmn") == []


def test_encoded_keys_and_tokens_need_the_right_structure():
    for key in (RSA_SHAPED, WRAPPED):
        text = base64.b64encode(key).decode()
        assert ("key", text) in found(f"see {text} there")
        assert not [k for k, _ in found(f"see {base64.b64encode(key[:-1]).decode()} there") if k == "key"]
        assert ("key", key.hex()) in found(key.hex())
    lines = base64.encodebytes(WRAPPED).decode()
    assert [k for k, _ in found(f"-----BEGIN PRIVATE KEY-----\n{lines}-----END PRIVATE KEY-----")].count("key") >= 1
    head, body = (base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256", "typ": "JWT"}, {"sub": "test"}))
    assert ("signed", f"{head}.{body}.c2ln") in found(f"{head}.{body}.c2ln")
    assert not [k for k, _ in found(f"{head[:-4]}.{body}.c2ln") if k == "signed"]


def test_private_keys_in_other_wrappings():
    # Not real keys: the right structures around constant bytes.
    dsa = der(0x30, der(2, b"\0") + b"".join(der(2, b"\x11" * n) for n in (128, 20, 128, 128, 20)))
    method = der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")) + der(0x30, b""))
    encrypted = der(0x30, method + der(4, b"\x22" * 160))
    for key in (dsa, encrypted):
        text = base64.b64encode(key).decode()
        assert ("key", text) in found(f"see {text} there")
        assert "key" not in dict(found(f"see {base64.b64encode(key[:-1]).decode()} there"))
    body = base64.encodebytes(WRAPPED).decode().strip()
    pem = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"
    assert ("key", json.dumps(body)[1:-1]) in found(json.dumps({"private_key": pem}))
    assert ("key", body.replace("\n", "\\r\\n")) in found("KEY=" + pem.replace("\n", "\\r\\n"))
    file = base64.b64encode(pem.encode()).decode()
    assert ("key", file) in found(f"tls.key: {file}\n")
    assert "key" not in dict(found("tls.crt: " + base64.b64encode(pem.replace("PRIVATE KEY", "CERTIFICATE").encode()).decode()))
    cipher = base64.encodebytes(b"\x33" * 160).decode().strip()
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    for end in ("\n", "\\n"):
        text = f"-----BEGIN RSA PRIVATE KEY-----\n{head}{cipher}\n-----END RSA PRIVATE KEY-----".replace("\n", end)
        assert ("key", cipher.replace("\n", end)) in found(text)
    assert "key" not in dict(found(f"-----BEGIN RSA PRIVATE KEY-----\n{cipher}\n-----END RSA PRIVATE KEY-----"))


def test_patterns_equal_plain_expressions_on_random_texts():
    # Made-up pieces of credentials in random order.
    plain = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 12),
             "access": (r"AKIA[A-Z0-9]+", 0, 0, 18), "hex": (r"[0-9a-f]+", 0, 0, 16)}
    pieces = ["password", "Secret", "api_key", "TOKEN", "AKIA", "ABCDEFGH", "01234567", "abcdef", "=", ": ", '"', "'", " ", ".", "é", "\n", "eyJ", "xyz/+"]
    draw = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(draw.choice(pieces, 30))
        for kind, (pattern, flags, part, least) in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text, flags) if len(m[part]) >= least]
            assert [(a, b) for k, a, b in spans(text) if k == kind] == expected


def test_signed_tokens_within_dotted_runs():
    # Made-up tokens without any real claims.
    head, body = (base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "none"}, {"sub": "test"}))
    token = f"{head}.{body}."
    assert found(f"a.{token}sig.{token}") == [("signed", token + "sig"), ("signed", token)]
    assert found(f"eyJx.{token}") == [("signed", token)]
    assert found("eyJ" * 1_700_000) == []  # 5 MB: ends at once only if parts aren't searched again and again


def test_secrets_of_odd_texts(odd_docs, no_docs):
    assert all(r.found == [] for r in odd_docs.select(secrets("text").alias("found")).collect())
    assert no_docs.select(secrets("text")).count() == 0


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i: i + 3])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_outliers(spark, odd_docs, no_docs):
    draw = np.random.default_rng(7)
    prose = [" ".join("".join(draw.choice(list("abcdefgh"), draw.integers(2, 9))) for _ in range(120)) for _ in range(80)]
    junk = [" ".join(w + "###" for w in p.split()) for p in prose[:6]]
    texts = prose + junk + ["a b c a b c x\n\nx\nx", "to be or not to be or not " * 10]
    docs = spark.createDataFrame([(100 + i, t, "en", None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    rows = {r.doc_id - 100: r for r in quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.kept == (i < len(prose))
    odd = {r.doc_id: r for r in quality_verdicts(odd_docs).collect()}
    for r in odd_docs.collect():
        assert (odd[r.doc_id].n_words, odd[r.doc_id].n_repeat_words) == (counts(r.text)[0], counts(r.text)[4])
    assert quality_verdicts(no_docs).count() == 0


def test_licence_texts_in_other_spellings(spark, odd_docs, no_docs):
    mit, bsd = KNOWN_TEXTS["MIT"][0], KNOWN_TEXTS["BSD-3-Clause"][0]
    texts = ["Copyright (c) 2020 A. Tester\n\n" + mit.upper().replace("\n", "\r\n  "), mit.replace("sublicense", "sub-licence"), mit + " But not on Sundays.",
             "© 1999, 2001 Someone\nAll rights reserved.\n" + bsd.replace('"', "''"), "Some prose.\nreleased under the MIT Licence\nLicensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sorted(find_licenses(docs).collect())
    assert [r.license for r in rows] == ["MIT", "MIT", None, "BSD-3-Clause", None]
    assert rows[4].notices == ["CC-BY-NC-4.0", "MIT"]
    assert all(r.license is None and r.notices == [] for r in find_licenses(odd_docs.withColumn("license", F.lit(1))).collect())
    assert find_licenses(no_docs).count() == 0


def test_whole_licences_are_known(spark):
    heads = {"Apache-2.0": "Apache License", "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE", "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE",
             "LGPL-2.1-only": "GNU LESSER GENERAL PUBLIC LICENSE", "MPL-2.0": "Mozilla Public License", "CC0-1.0": "Creative Commons Legal Code"}
    whole = {name: max(KNOWN_TEXTS[name], key=len) for name in heads}
    assert all(len(text) > 6000 and text.lstrip().startswith(heads[name]) for name, text in whole.items())
    texts = [(name, text.replace("\n", "\r\n  ")) for name, text in whole.items()]
    texts.append(("Apache-2.0", whole["Apache-2.0"].split("APPENDIX:")[0]))
    found = find_licenses(spark.createDataFrame(texts, "name string, text string")).collect()
    assert [r.license for r in found] == [r.name for r in found]


def test_copyright_lines_with_names_only(spark):
    lines = ["Copyright Jane Doe 2020", "Copyright The Foo Authors", "Copyright Joyent, Inc. and other Node contributors."]
    texts = [(name, f"{line}\n\n{KNOWN_TEXTS[name][0]}") for line in lines for name in ("MIT", "BSD-3-Clause")]
    # The licences' own sentences stay, also where a line begins with the word.
    own = re.compile(r"\s+(?=copyright\s+[a-z]+\b(?!]))|(?<!copyright)\s+(?=\(c\)\s+[a-z])", re.I)
    texts += [(name, own.sub("\n", text)) for name, known in KNOWN_TEXTS.items() for text in known]
    found = find_licenses(spark.createDataFrame(texts, "name string, text string")).collect()
    assert [(r.name, r.license) for r in found if r.license != r.name] == []


def test_mix_meets_targets(spark, odd_docs, no_docs):
    draw = np.random.default_rng(8)
    rows = [(i, f"s{draw.integers(3)}" if i % 3 else "hot", "w " * int(draw.geometric(0.02))) for i in range(2000)] + [(2000, None, "w " * 5), (2001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = {r.doc_id: r for r in mix_sources(docs).collect()}
    size, taken = Counter(), Counter()
    for i, source, text in rows:
        n = len((text or "").split())
        assert mixed[i].size == n and 0 <= mixed[i].copies <= 3
        size[source] += n
        taken[source] += n * mixed[i].copies
    # hot, s0, s1, s2 and null weigh 5, 2, 1, 5 and 2; the last is too small for its share.
    total, weights = sum(size.values()), {"hot": 5, "s0": 2, "s1": 1, "s2": 5}
    target = {s: (total - 15) * w / 13 for s, w in weights.items()} | {None: 15}
    if target["s2"] > 3 * size["s2"]:
        target = {s: (total - 15 - 3 * size["s2"]) * w / 8 for s, w in weights.items()} | {None: 15, "s2": 3 * size["s2"]}
    for i, source, _ in rows:
        assert mixed[i].target == pytest.approx(target[source])
    for source in size:
        assert abs(taken[source] - target[source]) <= 5
    assert {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()} == {i: r.copies for i, r in mixed.items()}
    assert mix_sources(odd_docs).count() == odd_docs.count()
    assert mix_sources(no_docs).count() == 0


def test_whole_copies_of_many_sizes_meet_the_target(spark, scratch):
    draw = np.random.default_rng(10)
    n, ideal = draw.integers(1, 4, 40_000), draw.uniform(0, 3, 40_000)
    rows = [("a", size, int(k), float(k * rate)) for size, k, rate in zip(range(1, 40_001), n, ideal)]
    target = sum(size * want for _, size, _, want in rows)
    rows += [("b", 90_000, 1, 0.5), ("b", 7, 30_000, 15_000.0), ("b", 0, 4, 4.0)]
    sizes = spark.createDataFrame(rows, "key string, size bigint, n bigint, ideal double").withColumn(
        "target", F.when(F.col("key") == "a", target).otherwise(150_000.0))
    found = whole_copies(sizes, scratch, 3).collect()
    assert len(found) == len(rows) and all(0 <= r.total <= 3 * r["all"] for r in found)
    taken = Counter()
    for r in found:
        taken[r.key] += r.size * r.total
    assert abs(taken["a"] - target) <= 2 and abs(taken["b"] - 150_000) <= 4


def test_toxic_texts_are_found_on_held_out_documents(spark, odd_docs, no_docs):
    # Made-up vocabulary: some words, and one stem with many endings, occur in toxic texts only.
    draw = np.random.default_rng(9)
    plain = ["".join(draw.choice(list("abcdefghijklm"), 5)) for _ in range(400)]
    bad = ["zounds", "yikes"] + ["quux" + e for e in plain[:60]]
    rows = []
    for i in range(1200):
        toxic = i % 5 == 0
        words = list(draw.choice(plain, 60)) + (list(draw.choice(bad, 3)) if toxic else [])
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), int(i % 7 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, rude int")
    labels = docs.where("doc_id < 800").select("doc_id", "rude", "toxic")
    scored = docs.select("doc_id", "toxic", toxicity(docs.select("doc_id", "text"), labels, ["rude", "toxic"]).alias("p")).collect()
    right = [(r.p.toxic > 0.5) == bool(r.toxic) for r in scored if r.doc_id >= 800]
    assert sum(right) >= 0.97 * len(right)
    unknown = odd_docs.select(toxicity(odd_docs, labels.limit(0), ["toxic"]).alias("p")).collect()
    assert {r.p.toxic for r in unknown} == {None}
    assert no_docs.select(toxicity(no_docs, labels, ["toxic"])).count() == 0


def test_labels_of_absent_documents_use_up_no_places(spark):
    docs = spark.createDataFrame([(i, "zounds" if i % 2 else "fine") for i in range(40)] * 2, "doc_id bigint, text string")
    labels = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model, = train(docs, labels, ["toxic"], max_texts=30)
    assert model.learned and len(model.traits) > 0
