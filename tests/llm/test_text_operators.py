"""Operators on documents against plain Python versions, on small rows made for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import byte_bpe, context_mixing, length_buckets, sharding, simhash_golay, token_cache
from strata.llm.context_mixing import score_texts
from strata.llm.license_scan import TEMPLATES, prepared, scan_licenses
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.quality_cascade import STATISTICS, cascade_order, judge_texts, text_statistics

WORDS = "the of and stone river green walks under bright old Haus über été ¿qué? 日本 x'll 12 3.5".split()


def made_texts() -> list[str | None]:
    """Texts invented for the tests: empty, long, repeated, and with odd characters."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(40)]
    passage = "\n".join(" ".join(rng.choices(WORDS, k=30)) for _ in range(3))
    texts += [f"{t}\n{passage}\n{u}" for t, u in zip(texts[:5], texts[5:10], strict=True)]
    texts += [texts[0], texts[0], None, "", " \n\t\n", "a\x00b \x1c c\x85d", "z" * 3000]
    texts += ["word " * 400, "Licensed under CC-BY. ALL rights, reserved!", "a b c a b c"]
    texts += ["Version 3 of the General Public License, GNU: licensed under it", "<|endoftext|> x"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "s") for i, t in enumerate(made_texts())]
    # Columns named like those that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, shard string").cache()


def operators(scratch: str):
    tokenizer = byte_bpe.read_tokenizer("byte_bpe_50k.json")
    ranks = byte_bpe.read_tokenizer("byte_bpe_multi_50k.tiktoken")
    return {
        "shard_rows": lambda df: sharding.shard_rows(df, 4),
        "scan_licenses": lambda df: scan_licenses(df, "text"),
        "drop_shared_lines": lambda df: drop_shared_lines(df, "doc_id", "text"),
        "judge_texts": lambda df: judge_texts(df, "text"),
        "group_near_duplicates": lambda df: simhash_golay.group_near_duplicates(df, "doc_id", "text"),
        "count_tokens": lambda df: token_cache.count_tokens(df, "text", tokenizer, f"{scratch}/counts"),
        "pack_by_length": lambda df: length_buckets.pack_by_length(df, F.length("text")),
        "score_texts": lambda df: score_texts(df, "text", F.col("doc_id") % 3 != 0),
        "encode_and_decode": lambda df: byte_bpe.encode_and_decode(df, "text", ranks),
    }


@pytest.mark.parametrize("name", sorted(operators("")))
def test_every_row_comes_back_once(spark, docs, scratch, name):
    """Odd texts, clashing columns, repeated rows and an empty table."""
    run = operators(scratch)[name]
    repeated = docs.unionByName(docs.where("doc_id < 3"))
    out = run(repeated)
    assert len(set(out.columns)) == len(out.columns)
    assert Counter(r.doc_id for r in out.collect()) == Counter(r.doc_id for r in repeated.collect())
    assert run(docs.where("doc_id < 0")).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(docs):
    rows = sharding.shard_rows(docs, 7, piece_rows=3).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())


def test_communication_counts_add_up_and_spread():
    before, pieces = np.array([0, 50, 50, 120, 200]), np.array([67, 67, 66])
    draws = np.array([[sharding.block_counts(before, pieces, b, s) for b in range(4)] for s in range(300)])
    assert (draws.sum(axis=2) == np.diff(before)).all() and (draws.sum(axis=1) == pieces).all()
    assert abs(draws[:, 0, 0].mean() - 50 * 67 / 200) < 0.6
    big = [sharding.hypergeometric(np.random.default_rng(i), 2 * 10**9, 10**9, 900) for i in range(300)]
    assert abs(np.mean(big) - 600) < 3 and abs(np.std(big) - 14.1) < 3


def test_statistics_match_plain_counts(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered)

    for row in text_statistics(docs, "text").collect():
        assert tuple(row[c] for c in STATISTICS) == plain(row.text), row.doc_id


def test_rules_reject_junk_and_keep_prose(spark):
    prose = " ".join(f"{a} {b}" for a, b in itertools.product(["Stone", "river", "old"], map(str.lower, "Ab Cd Ef Gh Ij Kl Mn Op Qr St Uv Wx".split())))
    texts = [prose, prose.upper(), prose.replace(" ", "### "), "buy now " * 60, "short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in judge_texts(df, "text").collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_rules_keep_prose_in_every_script_and_reject_lists(spark):
    """Sentences put together for the test from common words of each language."""
    rng = random.Random(3)
    stocks = {
        "zh": "我们 今天 在 河边 散步 看见 一座 古老 的 石桥 孩子 非常 高兴 因为 天气 很好".split(),
        "ja": "私たち は 今日 川 の そば を 歩いて 古い 石 橋 見ました とても 楽しかった です".split(),
        "th": "วันนี้ เรา เดิน ริม แม่น้ำ และ เห็น สะพาน หิน เก่า เด็ก ดีใจ มาก เพราะ อากาศ ดี".split(),
    }
    texts = {
        name: "\n".join("".join(rng.choices(words, k=25)) + "。" for _ in range(60))
        for name, words in stocks.items()
    }
    hindi = "हम आज नदी के किनारे टहलने गए और एक पुराना पत्थर का पुल देखा बच्चे बहुत खुश थे".split()
    texts["hi"] = " ".join(rng.choices(hindi, k=200)) + "।"
    # Many different words, so that hardly any three of them stand together twice.
    latin = [a + b for a in ("stone", "river", "green", "old") for b in ("", "s", "ly", "ness", "ish", "er", "est")]
    points = [" ".join(rng.choices(latin, k=9)) for _ in range(30)]
    texts |= {"points": "\n".join(f"- {x}" for x in points), "teasers": "\n".join(f"{x}..." for x in points)}
    texts["plain"] = "\n".join(points)
    texts["letters"] = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200))
    texts["links"] = " ".join("".join(rng.choices("abcdefgh", k=40)) for _ in range(60))
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    rows = {r.name: r for r in judge_texts(df, "text").collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {name for name, r in rows.items() if r.kept} == {"zh", "ja", "th", "hi", "plain"}


def test_rules_that_reject_more_for_their_cost_go_first(spark):
    sample = spark.range(20_000).select("id", F.repeat(F.lit("ab"), 500).alias("text")).cache()
    slow = F.length(F.regexp_replace(F.concat("text", F.col("id").cast("string")), "(a|b)", "")) > 0
    rules = {"never": F.col("id") < 0, "slow": slow, "fast": F.col("id") >= 0}
    assert cascade_order(sample, rules) == ["fast", "slow", "never"]


def test_phrases_are_found_word_for_word(docs):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row in scan_licenses(docs, "text").collect():
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = {
            label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
            for p, label in phrases.items()
        }
        every = sorted(itertools.chain(*places.values()))
        assert (row.n_words, row.n_base) == (len(words), len(every))
        assert (row.first_word, row.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert row.base_labels == ",".join(sorted(x for x, y in places.items() if y))


def test_reordered_notice_is_contained(docs):
    found = [r.labels for r in scan_licenses(docs, "text").collect() if "GNU" in (r.text or "")]
    assert found == ["GPL-3.0,gpl"]


def test_notices_are_found_however_they_are_wrapped(spark):
    """Every notice in comment lines of several widths, between made-up words."""
    cases = [
        (label, "\n".join(["/* " + "x y " * before, *(f" * {x}" for x in textwrap.wrap(notice, width)), " */ z"]))
        for label, notice in TEMPLATES
        for width, before in ((30, 3), (70, 12), (80, 40), (2000, 0))
    ]
    rows = scan_licenses(spark.createDataFrame(cases, "label string, text string"), "text").collect()
    assert [r.text for r in rows if r.label not in r.labels.split(",")] == []
    assert {"MIT", "BSD", "ISC", "MPL-2.0"} <= {r.label for r in rows}


def test_licences_are_told_from_their_relatives(spark):
    """Sentences made up for the test."""
    creative = "This work is licensed under a Creative Commons Attribution{} International License."
    cases = {
        "Researchers at MIT released the survey data under a commercial license": "",
        creative.format(" 4.0"): "CC-BY-4.0",
        creative.format("-ShareAlike 4.0"): "CC-BY-SA-4.0",
        creative.format("-NonCommercial-NoDerivatives 4.0"): "CC-BY-NC-ND-4.0",
        creative.format("-Non-Commercial 4.0"): "CC-BY-NC-4.0",
        creative.format(" 5.0"): "",
        "Text licensed under CC BY 4.0, photos licensed under CC BY-NC 4.0": "CC-BY-4.0,CC-BY-NC-4.0,cc-by",
        "It is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0,gpl",
        "It is licensed under the GNU General Public License, version 2": "GPL-2.0,gpl",
    }
    rows = scan_licenses(spark.createDataFrame([(t,) for t in cases], "text string"), "text")
    assert {r.text: r.labels for r in rows.collect()} == cases


def test_every_block_is_compared_with_every_template(spark):
    """Notices with words dropped, swapped and put in between, against plain loops."""
    rng = random.Random(5)
    texts = []
    for _ in range(6):
        for _, notice in TEMPLATES:
            words = notice.split()
            for _ in range(rng.randint(0, 3)):
                i = rng.randrange(len(words))
                words[i : i + 1] = rng.choice([[], [words[i], "stone"], [rng.choice(words)]])
            before, after = (rng.choices(WORDS, k=rng.randint(0, 50)) for _ in range(2))
            texts.append(" ".join(before + words + after))
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    templates = prepared([(label, cut.findall(x.lower())) for label, x in TEMPLATES], 0.9)

    def expected(text: str) -> dict[str, float]:
        words, best = cut.findall(text.lower()), {}
        for t in templates:
            for i in range(max(1, len(words) - t.width + 1)):
                block = set(words[i : i + t.width])
                if t.required <= block and not any(b <= block for b in t.barred):
                    if len(t.words & block) >= t.need:
                        share = len(t.words & block) / len(t.words)
                        best[t.label] = max(best.get(t.label, 0), share)
        return best

    rows = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), "text", {"no such phrase": "x"})
    found = 0
    for row in rows.collect():
        best = expected(row.text)
        assert row.labels == ",".join(sorted(best))
        assert row.score == pytest.approx(max(best.values(), default=0))
        found += bool(best)
    assert len(texts) / 4 < found < len(texts)


def test_shared_passages_stay_in_their_first_document_only(docs):
    rows = {r.doc_id: r for r in drop_shared_lines(docs, "doc_id", "text").collect()}
    texts = made_texts()
    passage = texts[40].split("\n")[1:4]
    assert all(line in rows[40].text for line in passage)
    assert not any(line in rows[i].text for line in passage for i in range(41, 45))
    for i, text in enumerate(texts):
        assert (rows[i].text == text) == (rows[i].removed_lines == 0)


def test_passages_of_short_lines_and_copies_go_as_a_whole(spark):
    """Lines of numbered words made for the test; one common line stands in every text."""
    words = map("w{}".format, itertools.count())

    def lines(n, k=12):
        return [" ".join(itertools.islice(words, k)) for _ in range(n)]

    common, passages = "all of us say thanks to you", [lines(n) for n in (3, 4, 5, 8, 12)] + [lines(25, 1)]
    texts, left = [], []
    for passage in passages:
        for _ in range(2):
            own = [*lines(3), common, *lines(1)]
            texts.append("\n".join([*own[:2], *passage, *own[2:]]))
            left.append("\n".join(own) if len(texts) % 2 == 0 else texts[-1])
    texts += [texts[0], texts[5], "\n".join(lines(1)), f"{lines(1)[0]}\n\n{common}\n", "la la la\n" * 40]
    left += ["", "", *texts[-3:-1], "la la la\nla la la"]
    texts += texts[-3:-1]
    left += ["", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in drop_shared_lines(df, "doc_id", "text").collect()}
    assert [rows[i].text for i in range(len(texts))] == left
    assert rows[12].removed_lines == texts[12].count("\n") + 1


def test_ordinary_lines_that_texts_share_stay(spark):
    """Made-up functions, letters and short passages just under and at the least length."""
    words = map("v{}".format, itertools.count())

    def line(k):
        return " ".join(itertools.islice(words, k))

    area = "def area(w, h):\n    x = w * h\n    return x"
    cost = "def cost(w, h):\n    x = w * h\n    return x"
    close = "Kind regards,\nAnn Bo of the example team"
    short, enough = f"{line(12)}\n{line(12)}", f"{line(12)}\n{line(13)}"
    texts = [area, cost]
    for shared in (close, short, enough):
        texts += [f"{line(9)}\n{shared}\n{line(9)}", f"{line(9)}\n{shared}\n{line(9)}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_shared_lines(df, "doc_id", "text").collect()}
    assert [rows[i] for i in range(7)] == texts[:7]
    assert rows[7] == "\n".join(texts[7].split("\n")[::3])


def test_removed_lines_are_those_of_all_repeated_runs(spark):
    """Made-up texts from few lines and passages, against a comparison of all runs of all texts."""
    rng = random.Random(23)
    stock = [" ".join(f"k{i}x{j}" for j in range(rng.choice([1, 2, 4, 9, 14, 30]))) for i in range(60)]
    passages = [rng.choices(stock, k=rng.randint(2, 14)) for _ in range(8)]
    texts = []
    for i in range(90):
        lines = [f"own{i}a", *rng.choice(passages), *rng.choices(stock, k=rng.randint(0, 4)), *rng.choice(passages)]
        texts.append(lines[rng.randint(0, 6) : rng.randint(8, 40)] or ["x"])
    texts += [["la la la"] * 40, ["la la la"] * 7, texts[3], texts[4][:1]]

    seen, left = set(), []
    for lines in texts:
        sizes, gone, ended = [len(x.split()) for x in lines], set(), {}
        spans = [(i, j) for j in range(1, len(lines) + 1) for i in range(j)]
        for i, j in spans:
            ended.setdefault(tuple(lines[i:j]), j)
        for i, j in spans:
            run, words = tuple(lines[i:j]), sum(sizes[i:j])
            if words >= (5 if j - i > 1 else 25) and (run in seen or ended[run] <= i):
                gone.update(range(i, j))
        if len(lines) == 1 and sizes[0] >= 5 and lines in texts[: len(left)]:
            gone.add(0)
        for _, group in itertools.groupby(sorted(gone), key=lambda i, c=itertools.count(): i - next(c)):
            places = list(group)
            if sum(sizes[i] for i in places) < 25 and len(places) < len(lines):
                gone.difference_update(places)
        left.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
        seen.update(ended)
    df = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_shared_lines(df, "doc_id", "text").collect()}
    assert [rows[i] for i in range(len(texts))] == left


def test_fingerprints_in_reach_share_a_key_and_groups_match(docs):
    rng = np.random.default_rng(3)
    one = rng.integers(0, 2**64, 400, dtype=np.uint64)
    two = one.copy()
    for i in range(len(two)):
        for bit in rng.choice(64, i % 4, replace=False):
            two[i] ^= np.uint64(1) << np.uint64(bit)
    looks, found = simhash_golay.fingerprint_keys(one)[0], simhash_golay.fingerprint_keys(two)[1]
    assert all(set(a.tolist()) & set(b.tolist()) for a, b in zip(looks, found, strict=True))
    rows = simhash_golay.group_near_duplicates(docs, "doc_id", "text").collect()
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a, b in itertools.combinations(rows, 2):
            if (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count() <= 3:
                group[a.doc_id] = group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
    assert {r.doc_id: r.component_id for r in rows} == group


def test_token_counts_match_the_library_and_are_cached(spark, docs, scratch):
    file = byte_bpe.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(file.decode())
    cache = f"{scratch}/counts"
    for _ in range(2):
        for row in token_cache.count_tokens(docs, "text", file, cache).collect():
            assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))
        stored = spark.read.parquet(cache)
        assert stored.count() == len({t or "" for t in made_texts()})


def test_very_long_white_space_is_counted(spark, scratch):
    file = byte_bpe.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(file.decode())
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_100_000, "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = token_cache.count_tokens(df, "text", file, f"{scratch}/counts").collect()
    assert {r.text: r.n_tokens for r in rows} == {t: len(library.encode(t)) for t in texts}


def test_boundaries_are_the_best_ones():
    rng = random.Random(5)
    for _ in range(100):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 8)))
        counts = [rng.randint(1, 9) for _ in lengths]
        buckets = rng.randint(1, 5)

        def cost(bounds, lengths=lengths, counts=counts):
            return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts, strict=True))

        best = min(
            cost([*cut, lengths[-1]])
            for k in range(min(buckets, len(lengths)))
            for cut in itertools.combinations(lengths[:-1], k)
        )
        found = length_buckets.best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and cost(found) == best


def test_batches_keep_to_their_budget(docs):
    rows = length_buckets.pack_by_length(docs, F.length("text"), 4, 500).collect()
    batches = Counter((r.bucket, r.batch) for r in rows)
    assert len({(r.bucket, r.batch, r.place) for r in rows}) == len(rows)
    for r in rows:
        assert r.n_tokens == len(r.text or "") <= r.padded_length
        assert batches[r.bucket, r.batch] == 1 or batches[r.bucket, r.batch] * r.padded_length <= 500


def test_scores_match_word_counts_and_beat_single_bytes(docs):
    rows = score_texts(docs, "text", F.crc32(F.col("doc_id").cast("string")) % 7 != 2).collect()
    tokens = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in rows}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in tokens.items() if i not in held_out for w in t)
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base)
        known = sum(w in counts for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), known, total)
    prose = [r for r in rows if r.doc_id in held_out and r.doc_id < 40]
    assert prose and np.mean([r.bits_per_byte for r in prose]) < 3


def test_contexts_keep_their_own_counts_in_a_large_corpus(spark, monkeypatch):
    """Random letters made for the test have millions of contexts; a seen text is still known."""
    rng = random.Random(11)
    letters = "".join(map(chr, range(48, 91))) + "{|}~"
    noise = ["".join(rng.choices(letters, k=20_000)) for _ in range(61)]
    texts = noise[:60] * 2 + [noise[0], noise[60]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for head in (2_000_000, 1_000):  # with scores held by every task, and joined ones
        monkeypatch.setattr(context_mixing, "HEAD_WINDOWS", head, raising=False)
        rows = score_texts(df, "text", F.col("doc_id") < 120).where("doc_id >= 120").collect()
        found.append({r.doc_id: r.bits_per_byte for r in rows})
    assert found[0][120] < 1 and found[0][121] > 5
    assert found[0] == pytest.approx(found[1])


def test_encoding_matches_the_library_and_decodes(docs):
    file = byte_bpe.read_tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    library = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(docs, "text", file).collect():
        ids = np.array(library.encode_ordinary(row.text or ""), dtype="<u4").tobytes()
        assert row.n_tokens == len(ids) // 4
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
