"""Corpus operators on small rows made up here, with odd ones among them."""

import hashlib
import os
import re
import time

import pytest

from cinesift.llm import (fingerprints, html_text, line_rules, mixing, near_duplicates, personal_data, pieces, secrets,
                          token_counts)

PROSE = " ".join(f"word{i}" for i in range(60))
# Made-up texts; the card number, address and credentials are invented for the test.
TEXTS = [PROSE, PROSE, PROSE.replace("word30", "other"), None, "", "one two", "a\n\ta\nb  ", "é" * 3000,
         "mail ab.c@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111, +1 (555) 010-9999",
         "password=abc123def and the password is Xk9#vQ2!mZ7w", "x " * 500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 3 else f"s{i % 3}", i, "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, PROSE, "en", "s1", 0, "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, key string")


def test_fingerprints_of_edited_texts(docs):
    got = fingerprints.fingerprint_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    order = sorted(got, key=lambda r: -r.doc_id)
    for row, after in zip(order, [*order[1:], order[0]]):
        text, following = TEXTS[row.doc_id] or "", TEXTS[after.doc_id] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.shared_start == len(os.path.commonprefix([text, edited]))
    assert len({r.fingerprint for r in got if r.doc_id in (0, 1)}) == 1


def test_personal_data_and_secrets():
    found = {k: TEXTS[8][a:b] for k, a, b, _ in personal_data.find_spans(TEXTS[8])}
    assert found == {"email": "ab.c@mail.example.com", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    assert [(k, TEXTS[9][a:b]) for k, a, b, _ in secrets.find_secrets(TEXTS[9])] == [
        ("assign", "password=abc123def"), ("credential", "Xk9#vQ2!mZ7w")]
    assert secrets.guess_cost("password") < secrets.guess_cost("aaaaaaaaaaaa1") < secrets.guess_cost("Xk9#vQ2!mZ7w")


def test_account_numbers_end_by_their_country():
    # Example numbers of the standard, not real accounts.
    for number in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00", "NO9386011117947",
                   "SE4550000000058398257466"):
        for text in (f"IBAN {number} BIC CAIXESBB", f"{number} EUR 20", f"SE00 1234 {number}", f"({number} )"):
            assert [text[a:b] for k, a, b, _ in personal_data.find_spans(text) if k == "iban"] == [number]
        assert not [k for k, *_ in personal_data.find_spans(number[:-1] + "X") if k == "iban"]


def _secrets(text):
    return [(k, text[a:b]) for k, a, b, _ in secrets.find_secrets(text)]


# The credentials in the following tests are made up.
def test_secrets_without_digits_are_judged_by_their_guesses():
    assert _secrets("the password is kJ#vQz!xWp$T") == [("credential", "kJ#vQz!xWp$T")]
    for prose in ("a password-protected file", "token-based, of course", "the secret ingredient", "password is password!?!"):
        assert _secrets(prose) == []


def test_assigned_secrets_are_found_and_redacted_whole(spark):
    assert _secrets("password=Summer!Xk29vQ$") == [("assign", "password=Summer"), ("credential", "Summer!Xk29vQ$")]
    rows = [("a password=Summer!Xk29vQ$ b",), ("dbPassword=Summer!1$, c",), ("token=abc123def.",)]
    texts = spark.createDataFrame(rows, "text string").select(secrets.redact_secrets("text")).collect()
    assert [r[0] for r in texts] == ["a [secret] b", "db[secret], c", "[secret]"]


def test_secrets_after_prefixed_and_repeated_credential_words():
    assert _secrets("DB_PASSWORD=pa$$w0rd!9x") == [("credential", "pa$$w0rd!9x")]
    assert _secrets("MY_PWD: kJ#vQz!xWp$T") == [("credential", "kJ#vQz!xWp$T")]
    assert _secrets("secret password is Xk9#vQ2!mZ7w") == [("credential", "Xk9#vQ2!mZ7w")]


def test_token_counts_equal_the_library_and_reuse_the_cache(docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    for _ in range(2):
        got = token_counts.count_tokens(docs, file, str(tmp_path / "cache"), by_word=True).collect()
        assert len(got) == len(TEXTS) + 2
        assert all(r.n_tokens == len(library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False))
                   for r in got if r.doc_id is not None)


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    got = pieces.encode_documents(docs, file).where("doc_id is not null").collect()
    assert all(r.pieces == library.encode(TEXTS[r.doc_id] or "") and r.restored for r in got)


def test_near_duplicates_link_edited_copies(docs):
    edited = near_duplicates.near_duplicates(docs)
    got = {r.doc_id: r.component_id for r in edited.where("doc_id is not null").collect()}
    assert got == {i: 0 if i < 3 else i for i in range(len(TEXTS))}
    kept = near_duplicates.keep_one(docs.where("doc_id is not null"), edited)
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(3, len(TEXTS))]


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= len(own)


def test_document_rules_count_repeats(docs):
    got = {r.doc_id: r for r in line_rules.document_rules(docs).collect()}
    assert (got[10].n_words, got[10].n_repeat_words, got[10].kept) == (500, 500, False)
    assert (got[6].n_dup_lines, got[6].word_chars, got[3].n_words, got[0].kept) == (0, 3, 0, True)


def test_main_text_leaves_menus_and_comments_out(spark):
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some  <b>text</b> here.<p>More."
            "<div class=comments><p>Nice!</div></article><footer>c</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, "v", None), (3, "w", "")], "page_id bigint, url string, html string")
    got = html_text.extract_text(pages, html_text.train_content_model(pages)).collect()
    assert [r.text for r in sorted(got)] == ["A & B\nSome text here.\nMore.", "", ""]


def test_head_ends_where_its_tags_are_left_out():
    def texts(html):
        return [text for _, text in html_text.parse_page(html).blocks]

    assert texts("<!DOCTYPE html><html><head><title>T</title><p>Text") == ["Text"]
    assert texts("<head><meta charset=utf-8><title>T</title><style>p{}</style>Text <b>on</b>") == ["Text on"]
    assert texts("<head><noscript><img src=a>x</noscript><script>1</script><title>T</title></head><body><p>Text") == ["Text"]


def _content(html):
    return html_text.main_text(html, html_text.ContentModel(html_text.Counter()))


def test_main_text_of_odd_pages_without_training():
    assert _content("<p>a<![foo[x]]> b") == "a b" and _content("<p>a <![ 1").startswith("a")
    assert _content('<body class="home has-sidebar"><div class=nav>n</div><p>Text') == "Text"
    assert _content("<article><div class=entry-header><h1>T</h1></div><p>x <math><mi>y</mi></math> z</article>") == "T\nx y z"
    assert _content('<div class="page with-comments"><main><p>Text</main><div class=comments><p>Nice!</div></div>') == "Text"


def test_deep_pages_take_linear_time():
    start = time.monotonic()
    tree = html_text.parse_page("<div>" * 20_000 + "x" + "</section>" * 20_000)
    assert len(tree.parents) == 20_001 and time.monotonic() - start < 5


def test_prose_after_credential_words_is_left_alone():
    for prose in ("The token is user-defined", "password is case-sensitive", "the password is well-protected."):
        assert _secrets(prose) == []
    assert _secrets("the token is x9-Kf2-pQ7z") == [("credential", "x9-Kf2-pQ7z")]


def test_operators_take_empty_tables(docs, tmp_path):
    empty = docs.where("false")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for df in (fingerprints.fingerprint_documents(empty), near_duplicates.near_duplicates(empty), mixing.mix_sources(empty),
               line_rules.document_rules(empty), token_counts.count_tokens(empty, file, str(tmp_path / "c"))):
        assert df.count() == 0


def test_words_are_split_at_ascii_space_only():
    assert re.findall(line_rules.WORD.replace(r"\t-\r", "\t-\r"), "a b c") == ["a b", "c"]
