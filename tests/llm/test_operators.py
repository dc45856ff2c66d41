"""The operators on small rows: odd values, empty tables, clashing names, and
brute-force versions of what the tables do not show."""

import random
import re
from collections import Counter
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.components import connected_components
from ledgerscope.llm.decontamination import WINDOW, drop_leaks, find_leaks, template_windows
from ledgerscope.llm.jobs import tokenizer_definition
from ledgerscope.llm.licenses import HEADERS, Notices, scan_licenses
from ledgerscope.llm.main_text import main_text
from ledgerscope.llm.mixing import mix_sources
from ledgerscope.llm.personal_data import find_personal_data, find_spans
from ledgerscope.llm.preferences import format_preferences
from ledgerscope.llm.quality import keep_good_documents, measure, quality_measures
from ledgerscope.llm.simhash import PAIRWISE_GROUP, close_links, drop_near_duplicates, near_duplicate_groups
from ledgerscope.llm.tokens import Encoder, compress, expand, stored_documents, token_blocks
from ledgerscope.llm.url_filter import judge_urls
from tests.llm.prose import PROSE

LONG = "word " * 50_000 + "9" * 50_000 + " " + "a" * 50_000
# Made up for these tests; the columns after the fourth clash with names that operators use inside.
DOCS = [(1, None, None, None, 1, 1, "x"), (2, "", "en", "src0", None, 1, "x"), (3, " \n\t", "xx", "a", 1, 1, "x"),
        (4, LONG, "en", "src0", 1, 1, "x"), (5, "same text here", "en", "src0", 1, 1, "x"),
        (6, "same text here", "en", None, 1, 1, "x")]
COLUMNS = "doc_id long, text string, lang string, source string, id long, print long, place string"


@pytest.fixture(scope="module", params=[DOCS, []], ids=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(request.param, COLUMNS)


def test_document_operators_take_odd_and_empty_tables(spark, docs):
    n, benchmark = docs.count(), spark.createDataFrame([(1, None), (2, ""), (3, "same text here")], "item_id long, text string")
    assert quality_measures(docs).count() == find_personal_data(docs).count() == n
    assert keep_good_documents(docs).columns == drop_leaks(docs, benchmark).columns == docs.columns
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups == ({1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5} if n else {})
    assert drop_near_duplicates(docs).count() == len(set(groups.values()))
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == ({5, 6} if n else set())
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert mix_sources(docs, {"src0": 2, "a": 1}).select("doc_id").distinct().count() == n
    stored = stored_documents(token_blocks(docs, tokenizer_definition())).orderBy("doc_id").collect()
    assert [r.n_tokens for r in stored][:2] == [1, 1][:n] and len(stored) == n
    files = docs.withColumn("path", F.col("source"))
    assert scan_licenses(files).where("license is null").count() == n


@pytest.mark.parametrize("kind", PROSE, ids="-".join)
def test_real_prose_of_every_kind_is_kept(kind):
    assert measure(PROSE[kind], kind[0]).kept and measure(PROSE[kind], None).kept
    letters = list(PROSE[kind])
    random.Random(1).shuffle(letters)
    assert not measure(("".join(letters) + " ") * 2, kind[0]).kept


@pytest.mark.parametrize("name", ["GPL-2.0", "MPL-2.0", "Apache-2.0", "LGPL-2.1"])
def test_long_legal_texts_are_kept(name):
    assert measure((resources.files("ledgerscope.llm") / "license_texts" / f"{name}.txt").read_text("utf-8"), "en").kept


def test_changed_values_are_found_only_if_consistent(spark):
    question = "A train covers 120 km in 3 hours. It needs 3 hours again for the next 120 km of the same long way."
    texts = [question.replace("120", "90").replace("3", "2"), question.replace("120", "90", 1), "Another text. " * 9,
             question + " We wait 5 hours. It needs 4 minutes now."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in sorted(leaks)] == [(0, 7), (3, 7)]


def test_questions_are_found_in_any_case_and_punctuation_and_with_other_names(spark):
    question = "Tom has 5 apples. Tom buys 3 more, then gives Mary (his sister) 2 apples.\nHow many has Tom now?"
    renamed = question.replace("Tom", "Anna").replace("Mary", "Peter")
    texts = [question, renamed, re.sub(r"[^\w\s]", "", question), re.sub(r"[^\w\s]", "", renamed), question.lower(),
             question.upper(), question.replace(" ", "\n  "), renamed.replace(" ", "\n"), question.replace("Tom", "Anna", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string")).collect()
    assert {r.doc_id for r in leaks} == set(range(8))


def test_questions_are_found_with_other_numbers_however_written(spark):
    questions = ["A box of 12kg holds 4 boxes of 3kg each and some paper. How much does the paper weigh?",
                 "Anna has three apples and buys twenty-five more at the market. How many apples does Anna have?",
                 "Sort the numbers 5 12 7 9 3 8 41 6 into ascending order and name the largest of them."]
    changed = [questions[0].replace("12kg", "20 kg").replace("3kg", "4kg").replace("4 boxes", "5 boxes"),
               questions[1].replace("three", "seven").replace("twenty-five", "12"),
               questions[2].replace("5 12 7 9 3 8 41 6", "1 2 30 4 50 6 7 80")]
    docs = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame(list(enumerate(questions)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(0, 0), (1, 1), (2, 2)}


def test_short_questions_are_found_inside_documents(spark):
    texts = ["In the quiz they asked: who wrote Hamlet? Nobody knew.", "Who wrote Hamlet?", "They asked who wrote Macbeth, twice.",
             "Why? Nobody knew.", "who wrote", "Why?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Why?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(0, 1), (1, 1), (5, 2)}


def test_tables_of_numbers_meet_no_lists_of_numbers(spark):
    rng = random.Random(2)
    numbers = [" ".join(str(rng.randrange(10 ** 6)) for _ in range(n)) for n in (100_000, 30)]
    docs = spark.createDataFrame([(1, numbers[0]), (2, "x " + numbers[1])], "doc_id long, text string")
    items = spark.createDataFrame([(7, numbers[1])], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(2, 7)]
    hashes = template_windows(docs.where("doc_id = 1"), "doc_id", F.col("text")).select("hash")
    assert hashes.count() == hashes.distinct().count() == 100_000 - WINDOW + 1


def test_preferences_share_the_common_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up conversations.
    chosen = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "good"), (2, 0, None, None),
                                    (None, 0, "user", "x"), (1, 0, "user", "q")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "bad"), (2, 0, None, None)], schema)
    got = {(r.conv_id, r.part, r.turn, r.rendered, r.trained) for r in format_preferences(chosen, rejected).collect()}
    assert got == {(1, "prompt", 0, "<|user|>\nq\n<|end|>\n", False), (2, "prompt", 0, "<|user|>\n\n<|end|>\n", False),
                   (1, "chosen", 1, "<|assistant|>\ngood\n<|end|>\n", True), (None, "chosen", 0, "<|user|>\nx\n<|end|>\n", False),
                   (1, "rejected", 1, "<|assistant|>\nbad\n<|end|>\n", True)}
    assert format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0


def test_urls_with_odd_parts(spark):
    urls = ["http://A.b.com/x?q", "b.com/x", None, "s://b.com", "s://xb.com/x", "s://b.com/xy/z#f"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("b.com/", "block"), ("b.com/xy", "allow"), (None, "block")], "rule string, verdict string")
    got = [tuple(r)[1:] for r in judge_urls(table, rules).orderBy("page_id").collect()]
    assert got == [("a.b.com", "/x", "b.com/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
                   ("b.com", "", None, "allow"), ("xb.com", "/x", None, "allow"), ("b.com", "/xy/z", "b.com/xy", "allow")]
    assert judge_urls(table, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)
    assert judge_urls(table.limit(0), rules).count() == 0


def test_licenses_come_from_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "x\nLicensed under the Apache License, Version 2.0.\ny"
    files = [(1, "a/LICENSE", mit), (2, "a/b/c/code", "text"), (3, "a/d/code", apache), (4, "e/code", "text"),
             (5, "a/b/COPYING", apache), (6, "a/code", None)]
    got = {r.doc_id: (r.license, r.origin) for r in scan_licenses(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", "a/d/code"), 4: (None, None),
                   5: ("Apache-2.0", "a/b/COPYING"), 6: ("MIT", "a")}


@pytest.mark.parametrize("text, name", [
    ("This project is licensed under the MIT License", "MIT"), ("# MIT License\n\nCopyright (c) 2020 Some Person", "MIT"),
    ("## License\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", "MIT"),
    ("Apache License 2.0", "Apache-2.0"), ("Licensed under the GNU General Public License v2.0", "GPL-2.0"),
    ("// SPDX-License-Identifier: (GPL-2.0 OR MIT)", "GPL-2.0 OR MIT"),
    ("/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR MIT */", "(GPL-2.0 WITH Linux-syscall-note) OR MIT"),
    ("Released under the license.", None), ("Version 2.0", None), ("He went to MIT by train.", None)])
def test_short_licence_notices(text, name):
    assert Notices(1000, {}).best(text)[0] == Notices(1000, {"the": 900, "license": 300, "mit": 100}).best(text)[0] == name


def test_directories_inherit_like_a_search_upwards(spark):
    rng, notices = random.Random(3), ["Released under the MIT License.", "Apache License 2.0", "no notice", None]
    paths = {"/".join([*rng.choices("ab", k=rng.randrange(5)), rng.choice(["LICENSE", "x.py", "y.py"])]) for _ in range(80)}
    files = [(i, path, rng.choice(notices)) for i, path in enumerate(sorted(paths))]
    own = {path: {notices[0]: "MIT", notices[1]: "Apache-2.0"}.get(text) for _, path, text in files}

    def search(path):
        parts = path.split("/")[:-1]
        above = ["/".join([*parts[:n], "LICENSE"]) for n in range(len(parts), -1, -1)]
        return own[path] or next((own[file] for file in above if own.get(file)), None)

    found = scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: search(path) for path in own}


def test_licences_are_known_by_their_texts_and_headers():
    notices = Notices(1000, {})
    for file in (resources.files("ledgerscope.llm") / "license_texts").iterdir():
        text = "Copyright (c) 2020 Some Person. All rights reserved.\n\n" + file.read_text("utf-8")
        assert notices.best(text)[0] == file.name.removesuffix(".txt")
    for name, header in HEADERS.items():
        lines = ["Reads numbers from tables.", "Copyright (C) 2020 Some Person", "", *header.split("\n")]
        code = "\n\nimport numbers\n" + "total = first + second\n" * 50
        assert notices.best("".join(f"# {line}\n" for line in lines) + code)[0] == name
        assert notices.best("/*\n" + "".join(f" * {line}\n" for line in lines) + " */" + code)[0] == name
    assert notices.best("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;")[0] == "MIT OR Apache-2.0"
    prose = "You may read this to the end of the day, and if it is not of use to you, the work will be there for any other."
    assert notices.best(prose) == notices.best("# " + prose) == (None, None)


def test_main_text_of_pages_without_landmarks():
    body = "".join(f"<p>{'A sentence of the article, long enough to count. ' * 4}</p><p>Short {i}.</p>" for i in range(4))
    aside = "<ul class='menu'><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul>"
    page = f"<html><body>{aside}<div class='cookie-notice'>We use cookies</div><h1>Title&amp;</h1>{body}" \
           "<section id=comments><p>A reader's long comment that should not appear in the text.</p></section></body>"
    lines = main_text(page).split("\n")
    assert lines[0] == "Title&" and lines[-1] == "Short 3." and len(lines) == 9
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_main_text_inside_wrappers_named_after_the_layout():
    text = "A sentence of the article, long enough to count. " * 4
    aside = "<div class='sidebar'><p>Something else to read, of some length.</p></div>"
    for name in ("elementor-widget-container", "has-sidebar", "no-sidebar"):
        for tag in ("article", "section"):
            page = f"<body><div class='{name}'><{tag}><p>{text}</p><p>{text}</p></{tag}>{aside}</div></body>"
            assert main_text(page) == "\n".join([text.strip()] * 2)


def test_main_text_has_all_articles_and_no_lists_of_links():
    text = "A sentence of the article, long enough to count. " * 4
    links = "<ul><li><a href=x>Some other page</a></li><li><a href=y>One more page</a></li></ul>"
    page = f"<body><article><h2>First</h2><p>{text}</p>{links}</article><article><p>{text * 2}</p><p>End.</p></article></body>"
    assert main_text(page) == "\n".join(["First", text.strip(), (text * 2).strip(), "End."])


@pytest.mark.parametrize("name", ["has-comments", "related", "newsletter"])
def test_main_text_inside_wrappers_named_after_other_parts(name):
    text = "A sentence of the article, long enough to count. " * 4
    for article in (f"<h1>Title</h1><p>{text}</p>", f"<article><p>Title</p><p>{text}</p></article>"):
        page = f"<body><div class='{name}'>{article}<div class='comments'><p>A reader's comment.</p></div></div></body>"
        assert main_text(page) == "Title\n" + text.strip()


def test_long_comments_stay_out_of_short_articles():
    comments = f"<section class='comments'><h2>Comments</h2><article><p>{'A long comment by a reader. ' * 40}</p></article></section>"
    for article in ("<article><p>A short article of one sentence.</p></article>", "<h1>A short article of one sentence.</h1>"):
        assert main_text(f"<body>{article}{comments}</body>") == "A short article of one sentence."


def test_main_text_of_a_page_inside_one_form():
    text = "A sentence of the article, long enough to count. " * 4
    page = f"<body><form><ul class='menu'><li><a href=x>Home</a></li></ul><h1>Title</h1><p>{text}</p><button>Go</button></form></body>"
    assert main_text(page) == "Title\n" + text.strip()


def test_main_text_keeps_short_and_linked_paragraphs():
    text = "A sentence of the article, long enough to count. " * 4
    parts = ["Title", "Short lead.", text.strip(), text.strip(), "A linked paragraph.", text.strip(), "Bye.", "Last."]
    body = "".join(f"<p><a href=x>{part}</a></p>" if "linked" in part else f"<p>{part}</p>" for part in parts)
    for page in (f"<body><div>{body}</div><div>Imprint</div></body>", f"<body><article>{body}</article><div>Imprint</div></body>"):
        assert main_text(page) == "\n".join(parts)


def test_confirmed_account_numbers():
    text = "Account GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33. SSN 123-45-6789; part 123-45-6780."
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in find_spans(text)][:1] == [("iban", "GB82 WEST 1234 5698 7654 32")]


def test_account_numbers_end_before_the_next_word():
    # Published sample numbers.
    text = "Pay to BE68 5390 0754 7034 BIC GKCCBEBB or AB12 WORD GB82 WEST 1234 5698 7654 32 BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32"
    found = [text[s["start"]:s["end"]] for s in find_spans(text) if s["kind"] == "iban"]
    assert found == ["BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"] * 2


def test_links_join_all_close_fingerprints(spark):
    """Also where more than PAIRWISE_GROUP candidates meet."""
    rng = random.Random(5)
    center = rng.getrandbits(63)
    prints = {center ^ sum(1 << rng.randrange(20) for _ in range(rng.randrange(5))) for _ in range(4 * PAIRWISE_GROUP)}
    prints = sorted(prints | {rng.getrandbits(63) for _ in range(50)})
    found = connected_components(close_links(spark.createDataFrame(
        [(p, i) for i, p in enumerate(prints)], "print long, first_id long"), 2)).collect()
    got = list(range(len(prints)))
    for row in found:
        got[row.node] = row.component
    want = list(range(len(prints)))
    for _ in prints:
        new = [min(want[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == want:
            break
        want = new
    assert got == want


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.zipf(1.5, 20_000) % 900, np.zeros(5000), np.arange(3), np.empty(0)):
        ids = ids.astype(np.uint32)
        packed = compress(ids, 1000, least=8)
        assert (expand(*packed, 1000) == ids).all() and len(packed[2]) <= len(ids)
        assert (expand(*packed, 1000, len(ids) // 3, len(ids) // 2) == ids[len(ids) // 3:len(ids) // 2]).all()


def test_grammar_leaves_no_frequent_pair():
    passage = np.random.default_rng(3).integers(0, 50_000, 2_000)
    ids = np.concatenate([part for i in range(5) for part in (passage, [50_000 + i])])
    rules, lengths, symbols = compress(ids, 60_000)
    assert (expand(rules, lengths, symbols, 60_000) == ids).all()
    assert lengths.max() > 1_000 and max(Counter(zip(symbols.tolist(), symbols[1:].tolist())).values()) < 4


def test_encoder_agrees_with_the_tokenizer_on_odd_white_space():
    encoder = Encoder(tokenizer_definition())
    texts = ["", " ", "a  b", "a\n\n\nb c", " x", "\n\nq\n", "a\tb c", "it's  \n ok  b", "a\x85b", "a\n b", "a <|endoftext|> b"]
    assert encoder.encode(texts) == [encoder.whole(text) for text in texts]
