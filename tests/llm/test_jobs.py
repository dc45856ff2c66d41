"""Every job against a plain, slower computation of the same result."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerscope.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [tuple(r) for r in jobs.read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def rows(df, key):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_page_texts_are_the_article_blocks(spark, folder):
    found = rows(jobs.page_texts(spark, folder), "page_id")
    pages = jobs.read_table(spark, folder, "pages").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", " " , re.sub("</?b>", "", block)) for block in re.split("</?(?:h1|p)>", article))
        blocks = [" ".join(html.unescape(block).split()) for block in blocks]
        assert found[page["page_id"]]["text"] == "\n".join(filter(None, blocks))
        assert found[page["page_id"]]["n_chars"] == len(found[page["page_id"]]["text"])


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def base_spans(text):
    """The four base kinds by plain patterns, as stated in the module."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
    }
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, right)) in enumerate(patterns.items())
             for m in re.finditer(pattern, text) if right(m[0], re.sub("[^0-9]", "", m[0]))]
    return [span for _, _, span in sorted(found)]


def test_personal_data_has_all_base_spans(spark, folder, documents):
    found = rows(jobs.personal_data(spark, folder), "doc_id")
    assert len(found) == len(documents)
    for doc_id, text in documents:
        spans = base_spans(text)
        row = found[doc_id]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(",")) | {""}
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_url_verdicts_follow_the_longest_rule(spark, folder):
    found = rows(jobs.url_verdicts(spark, folder), "page_id")
    for page in jobs.read_table(spark, folder, "pages").collect():
        host, path = re.fullmatch(r"\w+://([^/?#]*)([^?#]*).*", page["url"]).groups()
        fits = [rule for rule in jobs.URL_RULES if path.startswith(rule[rule.index("/"):])
                and ("." + host.lower()).endswith("." + rule.partition("/")[0])]
        rule = max(fits, key=len, default=None)
        assert tuple(found[page["page_id"]]) == (page["page_id"], host.lower(), path, rule, jobs.URL_RULES.get(rule, "allow"))


def test_token_index_reads_back_the_tokenizer_s_ids(spark, folder, documents):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    found = rows(jobs.token_index(spark, folder), "doc_id")
    start = 0
    for doc_id, text in sorted(documents):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Groups of close fingerprints by comparing every two documents."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


def test_near_duplicates_match_all_pairs(spark, folder, documents):
    found = rows(jobs.near_duplicates(spark, folder), "doc_id")
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in documents}
    groups = components(prints)
    assert len(set(groups.values())) < len(groups)
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_document_quality_counts(spark, folder, documents):
    found = rows(jobs.document_quality(spark, folder), "doc_id")
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        row = found[doc_id]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_quality_verdict_agrees_with_the_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = jobs.document_quality(spark, folder).join(jobs.read_table(spark, folder, "labels"), "doc_id")
    judged = judged.where("n_words >= 50").select("quality", "kept", "n_words").collect()
    # Short texts tell less about their words, so more poor ones may pass.
    for least, most, passing in ((50, 101, 0.2), (100, float("inf"), 0.1)):
        some = [r for r in judged if least <= r["n_words"] <= most]
        good = [r["kept"] for r in some if r["quality"] == 1]
        poor = [r["kept"] for r in some if r["quality"] == 0]
        assert sum(good) / len(good) > 0.99
        assert sum(poor) / len(poor) < passing


def test_leaked_documents_hold_whole_items(spark, folder, documents):
    items = jobs.read_table(spark, folder, "benchmark").collect()
    held = {(doc_id, item["item_id"]) for doc_id, text in documents for item in items if item["text"] in text}
    found = {tuple(r)[:2] for r in jobs.leaked_documents(spark, folder).collect()}
    assert held and held <= found


def test_mixed_documents_keep_to_the_weights(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    mixed = jobs.mixed_documents(spark, folder).collect()
    assert len({r["doc_id"] for r in mixed}) == len(mixed) == jobs.read_table(spark, folder, "documents").count()
    blocks = {(r["mixed_block"], r["source"]) for r in mixed}
    assert len({block for block, _ in blocks}) == len(blocks) == max(block for block, _ in blocks) + 1
    order = [source for _, source in sorted(blocks)]
    left, total = Counter(order), sum(jobs.SOURCE_WEIGHTS.values())
    given = Counter()
    for step, source in enumerate(order, 1):
        given[source] += 1
        for name, weight in jobs.SOURCE_WEIGHTS.items():
            assert abs(given[name] - step * weight / total) < 1
        if given[source] == left[source]:
            break


def test_pipeline_keeps_whole_documents(spark, folder):
    result = rows(corpus_pipeline.run(spark, folder), "doc_id")
    documents = jobs.read_table(spark, folder, "documents")
    kept = {r["doc_id"] for r in jobs.document_quality(spark, folder).where("kept").collect()}
    assert result and set(result) < kept
    starts = sorted((r["start"], r["n_tokens"]) for r in result.values())
    assert starts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns, name
