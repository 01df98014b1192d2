"""Corpus operators against brute-force versions on small tables with odd rows.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskatlas.llm import (
    fingerprints, main_text, mixing, near_duplicates, packing, private_data, quality, sharding, toxicity,
    web_archive,
)
from riskatlas.llm.components import connected_components
from riskatlas.llm.html_blocks import text_blocks
from riskatlas.llm.page_layouts import random_layout
from riskatlas.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


def prose(rng: random.Random, n: int) -> str:
    parts = "an the re ou st ing é ver ção ba lo mi".split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    some = [prose(rng, rng.randint(1, 400)) for _ in range(60)]
    return [*some, some[0], some[0], some[1] + " end", None, "", "  \n\t ", "one", "A B", prose(rng, 30_000),
            "x y z \x1c q", "same line\nsame line\n\nsame line", "ΑΣ ΣΑ İI <|endoftext|> <|ENDOFTEXT|> it's"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "clash", "clash") for i, t in enumerate(texts)]
    rows += [(None, "null key", None, None, None, None, None), (5, texts[5], "en", "s2", 1, "clash", "clash")]
    return _stored(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def no_docs(spark):
    return _stored(spark, spark.createDataFrame([], SCHEMA))


def _stored(spark, df):
    path = scratch_path(spark, "test-table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_chunks_cover_the_text_and_survive_an_edit():
    rng = random.Random(1)
    text = prose(rng, 3000)
    data = text.encode()
    ends = fingerprints.chunk_ends(data)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(data) and sizes.max() <= fingerprints.MAX_CHUNK
    fine = np.array([0, *ends[:-1]]) < fingerprints.FINE_BYTES
    assert sizes[:-1][~fine[:-1]].min() >= fingerprints.MIN_CHUNK
    assert sizes[fine].min() >= fingerprints.FINE_MIN_CHUNK and sizes[fine].max() <= fingerprints.FINE_MAX_CHUNK
    gear = 0
    for byte in data[:500]:
        gear = (gear * 2 + int(fingerprints.GEAR[byte])) % 2**32
    assert gear == fingerprints.gear_hashes(data)[499]
    own = fingerprints.fingerprint(text)
    assert fingerprints.containment(own, fingerprints.fingerprint("New start. " + text)) > 0.97
    assert fingerprints.containment(own, fingerprints.fingerprint(prose(rng, 3000))) < 0.05
    assert 0.6 < fingerprints.containment(own, fingerprints.fingerprint(text[:len(text) * 2 // 3])) < 0.68


def test_short_texts_share_chunks_after_an_edit():
    rng = random.Random(7)
    for size in range(30, 121, 10):
        near, far = [], []
        for _ in range(200):
            text, other = prose(rng, 60)[:size], prose(rng, 60)[:size]
            own, third = fingerprints.fingerprint(text), size // 3
            near.append(fingerprints.containment(own, fingerprints.fingerprint(text[:-third] + other[:third])))
            far.append(fingerprints.containment(own, fingerprints.fingerprint(other)))
        assert np.mean(near) > 0.4 and np.mean(np.array(near) > 0) > 0.9 and np.mean(far) < 0.05, size


def test_fingerprint_columns(spark, docs, texts, no_docs):
    paired = docs.withColumn("other", F.lit(texts[1]))
    rows = fingerprints.with_fingerprints(paired, "text", ["other"]).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert r["fingerprint"] == fingerprints.fingerprint(r["text"])
        assert r["other_containment"] == fingerprints.containment(r["fingerprint"], r["other_fingerprint"])
    assert {r["fingerprint"] for r in rows if not r["text"]} == {""}
    assert fingerprints.containment("", "") == 1 and fingerprints.containment("", rows[0]["other_fingerprint"]) == 0
    assert fingerprints.with_fingerprints(no_docs, "text").count() == 0


def slow_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark, docs, texts, no_docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    prints = {r["doc_id"]: r["simhash"] % 2**64 for r in rows}
    for i, text in enumerate(texts):
        assert prints[i] == slow_simhash(text), i
    for r in rows:
        linked = {r["simhash"] % 2**64}
        while True:
            more = {p for p in prints.values() if any((p ^ q).bit_count() <= 3 for q in linked)}
            if more <= linked:
                break
            linked |= more
        assert r["component_id"] == min((i for i, p in prints.items() if p in linked and i is not None), default=None)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_links_are_complete_for_every_place_of_the_differing_bits(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = set(base)
    for value in base:
        for k in (1, 2, 3, 4):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), k)))
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    want = {(signed(a), signed(b)) for a in prints for b in prints
            if signed(a) < signed(b) and (a ^ b).bit_count() <= 3}
    links = near_duplicates.simhash_links(spark.createDataFrame([(signed(p),) for p in prints], "simhash long"))
    found = [tuple(r) for r in links.collect()]
    assert set(found) == want and len(found) <= 2 * len(want)


def test_link_keys_are_never_broadcast(spark, capsys):
    links = near_duplicates.simhash_links(spark.createDataFrame([(1,), (3,)], "simhash long"))
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 90)] + [(200, 200), (5, 90)]
    links += [(b, a) for a, b in links[:5]]
    random.Random(2).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 90)} | {5: 5, 90: 5}
    assert found == want


def test_quality_counts(spark, docs, no_docs):
    for r in quality.with_quality(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        inside = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_repeat_words"] == len(inside) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert quality.with_quality(no_docs).count() == 0


def test_compression_bands_reject_noise_and_repetition():
    rng, packer = random.Random(4), quality.zstandard.ZstdCompressor(level=3)
    kept = lambda text: quality.assess(text, packer)[-1]
    clean = prose(rng, 3000)
    columns = " ".join(f"{i % 7} of {i}" for i in range(6000))
    assert kept(clean)
    assert not kept(columns) and not kept(clean[:4000] + columns)
    assert not quality.in_band(5000, 1.05) and quality.compression(os.urandom(9000), packer)[1] == 1


def test_encoded_data_is_rejected_at_every_length():
    rng, packer = random.Random(5), quality.zstandard.ZstdCompressor(level=3)
    lines = lambda s: "\n".join(s[i:i + 76] for i in range(0, len(s), 76))
    starts = [band[0] for band in quality.BANDS]
    for size in {*starts[1:], *(s - 1 for s in starts[1:]), 3000, 4096, 100_000}:
        encoded = lines(base64.b64encode(rng.randbytes(size)).decode())[:size]
        printable = "".join(rng.choices([chr(c) for c in range(32, 127)], k=size))
        for noise in (encoded, printable):
            *_, ratio, bad_share, kept = quality.assess(noise, packer)
            assert not kept, size
            assert size < 256 or bad_share == 1 and not quality.in_band(size, ratio), size
    clean = prose(rng, 3000)[:12_000]
    assert quality.assess(clean, packer)[-1]
    assert not quality.assess(clean + "\n" + lines(base64.b64encode(rng.randbytes(21_000)).decode()), packer)[-1]


def test_shards_are_contiguous_and_balanced(spark, docs, texts, no_docs):
    rows = sharding.shard_by_bytes(docs, 8).collect()
    assert len(rows) == len(texts) + 2
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in rows)
    order = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in order]
    assert ids == sorted(ids)
    for s in {r["shard"] for r in rows}:
        own = [r["slot"] for r in order if r["shard"] == s]
        assert own == list(range(len(own)))
    even = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(4000)], "doc_id long, text string")
    sizes = sharding.shard_by_bytes(_stored(spark, even), 8).groupBy("shard").agg(F.sum("size")).collect()
    assert len(sizes) == 8 and max(s[1] for s in sizes) - min(s[1] for s in sizes) <= 100
    assert sharding.shard_by_bytes(no_docs, 8).count() == 0


PRIVATE_TEXTS = [
    "mail a.b@c.de and x@y.z@w.v, @no.name q@nodot 1@-.-.", "a" * 50_000 + "@", "@a.b" * 500 + " c@d.e",
    "ip 10.0.0.255 1.2.3.4.5.6.7.8 999.1.1.1 001.002.3.4 1.2.3", "1" * 30_000 + ".",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 5500005555555559x 1 2 3 4111111111111111 7",
    "call +1 (212) 555-0100 or +44 20 7946 0958. +1 +22 +123456789012345678 +1 (((",
    "", None, "é" * 10 + " z@z.zz",
]


def slow_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(d):
        total = 0
        for i, c in enumerate(reversed(d)):
            v = int(c) * (1 + i % 2)
            total += v - 9 if v > 9 else v
        return total % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, rule, valid in rules for m in re.finditer(rule, text) if valid(m[0])]


@pytest.mark.parametrize("text", PRIVATE_TEXTS)
def test_private_spans_match_plain_patterns(text):
    base = [s[:3] for s in private_data.find_spans(text) if s[0] in private_data.KINDS[:4]]
    short = (text or "") if len(text or "") < 40_000 else text[-300:]
    shift = len(text or "") - len(short)
    assert base == [(k, a + shift, b + shift) for k, a, b in slow_spans(short)]


def test_private_spans_of_random_texts():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("a1@. +-()0259", k=rng.randint(1, 60)))
        assert [s[:3] for s in private_data.find_spans(text) if s[0] in private_data.KINDS[:4]] == slow_spans(text), text


def test_checksums_context_and_redaction(spark, docs, no_docs):
    # Published example numbers, not real accounts.
    kinds = lambda t: [s[0] for s in private_data.find_spans(t)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("my social security number is 078-05-1120") == ["ssn"] and kinds("part 078-05-1120") == []
    text = "Write to a@b.cd or call +1 212 555 0100."
    assert private_data.redact(text, private_data.find_spans(text)) == "Write to <EMAIL> or call <PHONE>."
    after = {r["doc_id"]: r["text"] for r in private_data.redact_private_data(docs).collect()}
    assert all(after[r["doc_id"]] == r["text"] for r in docs.collect())
    assert private_data.with_private_data(no_docs).count() == 0


# Published example numbers and one of a made-up country, not real accounts.
ACCOUNTS = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332",
            "SE45 5000 0000 0583 9825 7466", "CZ65 0800 0000 1920 0014 5399", "RO49 AAAA 1B31 0075 9384 0000",
            "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
            "XX83 1234 5678 9012 3456"]


@pytest.mark.parametrize("account", ACCOUNTS)
def test_account_numbers_end_where_their_country_says(account):
    for number in (account, account.replace(" ", "")):
        assert private_data.iban_valid(number)
        for after in ("", " now", " BIC GIBAATWW", " 2024", " A 1", " " + ACCOUNTS[1], ", EUR 1000"):
            text = f"REF AB12 3456 {number}{after}"
            assert (14, 14 + len(number)) in list(private_data._ibans(text)), text
        assert not list(private_data._ibans(number + "1"))
    text = f"Pay {account} BIC GIBAATWW"
    assert account[5:] not in private_data.redact(text, private_data.find_spans(text))


def test_archive_round_trip(spark):
    big = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(3, "http://a.example/ x\r\ny", big), (2, None, big), (9, "u", big), (1, "", "short"), (4, "u", "short"),
             (5, "u", None), (None, "u", big), (2, None, big), (6, "u", "z" * 99), (7, "u", "z" * 99)]
    table = _stored(spark, spark.createDataFrame(pages, "page_id long, url string, html string"))
    path = scratch_path(spark, "test-archive")
    web_archive.write_captures(table, path)
    rows = web_archive.assemble_captures(web_archive.read_records(spark, path)).collect()
    assert len(rows) == len(pages)
    found = sorted(((r.metadata.fields.get("page"), r.response.record_type, r.metadata.fields.get("first-page"),
                     r.response.payload_digest, r.response.payload_bytes) for r in rows), key=str)
    want, seen = [], set()
    for page, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        payload = (html or "").encode()
        again = len(payload) >= 100 and payload in seen
        seen.add(payload)
        want.append((None if page is None else str(page), "revisit" if again else "response", "2" if again else None,
                     hashlib.sha256(payload).hexdigest(), len(payload)))
    assert found == sorted(want, key=str)
    assert all(r.request is not None for r in rows)
    assert {bytes(r.response.payload) for r in rows if r.response.payload is not None} == {
        (h or "").encode() for _, _, h in pages}
    own = {r.capture_id: r for r in rows}
    assert all(own[r.response.refers_to].metadata.fields["page"] == "2" for r in rows if r.response.refers_to)


def test_capped_targets_share_the_excess():
    assert mixing.capped_targets([10, 100, 1000], [3, 1, 2], 600, 2) == pytest.approx([20, 580 / 3, 1160 / 3])
    assert mixing.capped_targets([10, 20], [1, 1], 60, 2) == [20, 40]
    assert mixing.capped_targets([], [], 0, 2) == [] and mixing.capped_targets([0, 5], [3, 1], 7.5, 2) == [0, 7.5]


def test_splitting_tree_keeps_quotas():
    split = mixing.split_quotas([100, 0, 37, 1], 8, 1)
    assert split.sum(0).tolist() == [100, 0, 37, 1] and np.ptp(split.sum(1)) <= 1 and split.min() >= 0


def test_mixture_meets_targets(spark, docs, no_docs):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 400), [None, "a", "b", "b", "b"][i % 5]) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, source string")
    sizes = {s: sum(r[1] for r in rows if r[2] == s) for s in (None, "a", "b")}
    asked = {None: 2.0 * sizes[None], "a": 0.3 * sizes["a"], "b": 1.45 * sizes["b"]}
    targets = spark.createDataFrame(list(asked.items()), "source string, target double")
    planned = mixing.plan_mixture(table, targets, 8)
    first, again = (sorted(map(tuple, planned.select("doc_id", "shards").collect())) for _ in range(2))
    assert first == again and len(first) == 5000
    taken = {s: 0 for s in asked}
    for r in planned.collect():
        assert len(r["shards"]) <= 2 and all(0 <= s < 8 for s in r["shards"])
        taken[r["source"]] += r["size"] * len(r["shards"])
    for s in asked:
        assert abs(taken[s] - asked[s]) <= 800, (s, taken[s], asked[s])
    drawn = mixing.draw_mixture(planned)
    assert drawn.count() == sum(len(s) for _, s in first)
    counted = docs.withColumn("size", mixing.count_words()).collect()
    assert all(r["size"] == len((r["text"] or "").encode().split()) for r in counted)
    assert mixing.plan_mixture(no_docs.withColumn("size", F.lit(1)), targets, 8).count() == 0


@pytest.mark.parametrize("seed", [9, 1, 2, 3, 4])
def test_toxicity_learns_from_confirmed_and_unlabelled_texts(spark, no_docs, seed):
    rng = random.Random(seed)
    # Harmless stand-ins for toxic words.
    bad = ["zork", "blarg", "fnord", "gruk"]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 10 == 0
        words = prose(rng, rng.randint(10, 200)).split()
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(bad).title() + "!"
        rows.append((i, " ".join(words)))
        if i < 900 and i % 3:
            labels.append((i, int(toxic)))
    rows += [(5000, None), (5001, ""), (None, "zork")]
    labels += [(None, 1), (3, None), (9999, 1), (10, 1), (10, 1)]
    table = _stored(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(table, marks)
    scored = toxicity.with_toxicity(table, model).collect()
    unseen = [r for r in scored if r["doc_id"] is not None and 900 <= r["doc_id"] < 5000]
    right = [(r["toxicity"] >= 0.5) == (r["doc_id"] % 10 == 0) for r in unseen]
    assert sum(right) / len(right) > 0.98
    assert all(0 <= r["toxicity"] < 0.5 for r in scored if not r["text"])
    nothing = toxicity.train_toxicity_model(no_docs, marks.limit(0))
    assert toxicity.with_toxicity(no_docs, nothing).count() == 0
    assert nothing.score(toxicity.word_hashes("any text")) < 0.5


def test_packing_round_trip(spark, docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    by_doc: dict[int, list] = {}
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4 == 2 ** r["bucket"] <= 2048
        by_doc.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(bytes(p["ids"]) for p in pieces), "<u4").tolist() == ids, i
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces)])[:-1].tolist()
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}
    assert packing.pack_documents(no_docs, path).count() == 0


def test_archives_and_main_text_of_no_pages(spark):
    pages = _stored(spark, spark.createDataFrame([], "page_id long, url string, html string, main_text string"))
    path = scratch_path(spark, "test-archive")
    web_archive.write_captures(pages, path)
    assert web_archive.assemble_captures(web_archive.read_records(spark, path)).count() == 0
    found = main_text.with_main_text(pages)
    assert found.columns == pages.columns and found.count() == 0


def test_blocks_of_broken_pages():
    texts_of = lambda page: [b.text for b in text_blocks(page)]
    assert texts_of("<p>a &amp; b<p><b>c</b>d<br>e &lt;x&gt;<!-- <p>no --><script>if (a<b) '</p>'</script>f") == [
        "a & b", "cd", "e <x>f"]
    assert texts_of(None) == texts_of("") == texts_of("<div><!-- open") == []
    assert texts_of("plain \n text</div></p>") == ["plain text"]
    assert text_blocks('<div title="a > b" class="Site-Menu"><li>x<li><a href=y>y z</a>')[1] == (
        "y z", ("div", ".site", ".menu", "li"), 3)


def test_text_after_icons_is_kept():
    texts_of = lambda page: [b.text for b in text_blocks(page)]
    for icon in ("<svg-icon name=x></svg-icon>", "<template-x></template-x>", "<title-bar></title-bar>", "<svg/>",
                 '<svg class="a > b" />', "<SVG width='1'\n/>", "<svg><path d='M0'/><text>no</text></svg>",
                 '<svg a="/>">no</svg>', "<script src=x/>no</script>"):
        page = f"<div>{icon}<p>first</p>{icon}<p>second</p></div>"
        assert texts_of(page) == ["first", "second"], icon
        assert [b.path for b in text_blocks(page)][-1][-1] == "p", icon


def test_quotes_in_tags_lose_no_text():
    texts_of = lambda page: [b.text for b in text_blocks(page)]
    for tag in ("<p data-x=don't>", "<p it's>", "<p a=b'c d=\"e > f\">", "<p '>", "<p title = 'x > y'>", '<p a="b"">'):
        assert texts_of(f"{tag}First it's here.</p><p>Then \"this\".</p>") == ["First it's here.", 'Then "this".'], tag


def test_time_grows_with_the_page():
    def seconds(n: int) -> float:
        page = "<b>" * n + "<p>x" * n + "</i>" * n + "<a title='" * n
        start = time.perf_counter()
        assert len(text_blocks(page)) == n
        return time.perf_counter() - start
    seconds(1000)
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.01)


def test_many_private_spans_take_time_in_proportion():
    # Made-up numbers.
    text = "ssn 078-05-1120, a@b.cd; " * 20_000
    start = time.perf_counter()
    assert len(private_data.find_spans(text)) == 40_000
    assert time.perf_counter() - start < 10


def test_rows_stay_whole_when_cores_change(spark):
    rows = [(i % 900, f"text {i} " * (i % 40), "s") for i in range(20_000)]
    path = scratch_path(spark, "test-table")
    spark.createDataFrame(rows, "doc_id long, text string, _place string").coalesce(1).write.option(
        "parquet.block.size", 1 << 16).parquet(path)
    setting, size = "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    try:
        spark.conf.set(size, 1000)
        spark.conf.set(setting, 4)
        sharded = sharding.shard_by_bytes(spark.read.parquet(path), 8)
        spark.conf.set(setting, 3)
        found = sharded.collect()
    finally:
        spark.conf.unset(setting)
        spark.conf.unset(size)
    assert sorted((r.doc_id, r.text, r._place) for r in found) == sorted(rows)
    assert [r.doc_id for r in sorted(found, key=lambda r: (r["shard"], r.slot))] == sorted(r[0] for r in rows)


def test_columns_with_odd_names_stay(spark):
    rows = [(i, "some text", "s", 1, 2, 3) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _source int, `a.b` int, piece int")
    targets = spark.createDataFrame([("s", 10.0)], "source string, target double")
    planned = mixing.plan_mixture(table.withColumn("size", mixing.count_words()), targets, 2)
    assert {(r["_source"], r["a.b"]) for r in planned.collect()} == {(1, 2)}
    packed = packing.pack_documents(table, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {(r["_source"], r["a.b"], r["piece"]) for r in packed.collect()} == {(1, 2, 3)}


def test_block_labeller_on_unseen_layouts(spark):
    params = main_text.train_block_labeller()
    rng = np.random.default_rng(12345)
    pages = [random_layout(rng) for _ in range(200)]
    found = main_text.label_blocks([[b for b, _ in page] for page in pages], params)
    right = np.concatenate([f == [m for _, m in page] for f, page in zip(found, pages)])
    assert right.mean() > 0.98
    page = ("<body><nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><article><h1>Title here</h1>"
            "<p>First &amp; long paragraph of the story with many words in it.<p>Second <i>par</i>agraph of this "
            "story.</article><section class=comments><p>Reply: I liked it</section><footer>© site</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a href=x>Menu</a></nav>")],
                                 "page_id long, html string")
    texts_ = {r["page_id"]: r["main_text"] for r in main_text.with_main_text(rows).collect()}
    assert texts_ == {1: "Title here First & long paragraph of the story with many words in it. Second paragraph "
                         "of this story.", 2: "", 3: "", 4: ""}


def test_crc_of_packed_ids_is_little_endian(spark):
    ids = np.array([7, 300], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)
