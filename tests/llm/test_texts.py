"""Operators on texts, against plain versions, exact round trips and held-out rows."""

import os
import random
import time
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from ledgerflow.llm import language, line_templates, packing, page_text, pieces, quality, simhash, toxicity

ODD = [None, "", " ", "\n", "a", "Ärger über\tÖl \U0001d518", "x " * 30_000, "same text here", "same text here"]


def documents(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"`{c}` string" for c in more)]))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    table = pieces.piece_table(open(vocabulary("piece_bpe_32k.model"), "rb").read())
    draw = random.Random(5)
    mixed = ["".join(draw.choices(list(table.piece_ids), k=5)).replace("▁", " ") + draw.choice(["\n", "\t", "aaaaaaa", "▁", ""]) for _ in range(3000)]
    for text in [*mixed, *(t for t in ODD if t is not None)]:
        assert table.encode(text) == library.encode(text)
        assert table.decode(table.encode(text)) == library.decode(library.encode(text))
    rows = pieces.encode_documents(documents(spark, ODD), vocabulary("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(ODD)}


def test_packed_ids_are_the_tokenizers_ids_once_each(spark):
    file = vocabulary("word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark, ODD), file).collect()
    tokenizer, sequences = Tokenizer.from_file(file), {}
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())


def test_fingerprint_groups_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [draw.choices(words, k=120) for _ in range(20)]
    texts = [*ODD, *(" ".join(b[:i] + ["New"] * (i % 3) + b[i:]) for b in base for i in range(8))]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = []
    for i, text in enumerate(texts):
        parts = (text or "").lower().encode().split() if (text or "").isascii() else text.encode().lower().split()
        shingles = [b" ".join(parts[k : k + 3]) for k in range(len(parts) - 2)] or [b" ".join(parts)] * bool(parts)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert found[i].fingerprint == f"{prints[-1]:016x}"
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_lines_recur_only_in_different_company(spark):
    clean = [f"{chr(97 + i)} begins this text\n{chr(98 + i)} ends it here" for i in range(8)]
    notice = "this made up notice was printed on day {} of the year by nobody"
    shared = [t.replace("\n", f"\n{notice.format(i)}\n") for i, t in enumerate(clean)]
    copies = ["one whole text\nthat was copied\nmany times over"] * 8
    texts = [*shared, *copies, None, "", "\n\n"]
    docs = documents(spark, texts, **{"dropped lines": [str(i) for i in range(len(texts))]})
    out = line_templates.drop_recurring_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate([*clean, *copies, None, "", "\n\n"]))
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_blocks_of_fixed_lines_recur(spark):
    # Made-up texts: unrelated ones with a header and a footer of several lines, and near copies with a title of their own.
    names = [chr(97 + i) * 3 for i in range(12)]
    clean = [f"{n} begins this text\n\n{n} goes on\n{n} ends it here" for n in names]
    framed = [f"Our paper\nprinted daily\n{t}\n\nAll rights reserved\nWrite to us\nor call" for t in clean]
    copies = [f"{n} has this title\n" + "\n".join(f"{w} line of a copied text" for w in ("first", "second", "third", "fourth", "fifth")) for n in names]
    out = line_templates.drop_recurring_lines(documents(spark, [*framed, *copies]))
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate([*(t + "\n" for t in clean), *copies]))


def test_copies_and_repeats_keep_no_line_in_other_texts(spark):
    # Made-up texts: a notice in unrelated ones, in one that repeats it, and in one copied many times.
    names = [chr(97 + i) * 3 for i in range(8)]
    clean = [f"{n} begins this text\n{n} ends it here" for n in names]
    noted = [t.replace("\n", "\nPlease note\n") for t in clean]
    repeats = "\nPlease note\n".join(f"{a}{b} says" for a in names for b in names)
    copies = ["one whole text\nPlease note\nthat was copied\nmany times over"] * 200
    out = line_templates.drop_recurring_lines(documents(spark, [*noted, repeats, *copies]))
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate([*clean, repeats.replace("\nPlease note", ""), *copies]))


def test_languages_and_quality_of_stored_and_odd_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    net = language.learn_languages(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1")
    found = language.identify_languages(held, net).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(documents(spark, ODD), net).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4 and odd[5] != "und"
    assert language.learn_languages(docs.limit(0)) is None
    field = quality.learn_quality(docs, labels.where("doc_id % 2 = 0"))
    scored = quality.score_quality(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents(spark, ODD), field).collect())


def test_toxic_segments_equal_brute_force(spark, data_dir):
    draw = random.Random(1)
    for _ in range(200):
        scores = [draw.choice([-2.0, -1.0, 1.0, 3.0]) for _ in range(12)]
        best = max(sum(scores[i:j]) for i in range(12) for j in range(i + 1, 13))
        found = toxicity.maximal_segments(list(range(12)), scores, -1.0)
        assert max((s for *_, s in found), default=best) == pytest.approx(best)
        assert all(sum(scores[a : b + 1]) == pytest.approx(s) for a, b, s in found)
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    terms = toxicity.learn_toxicity(docs, labels.where("doc_id % 2 = 0"))
    rows = toxicity.score_toxicity(docs, terms).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.score >= 0.3 for r in rows if r.toxic]) > 0.85
    assert np.mean([r.score >= 0.3 for r in rows if not r.toxic]) < 0.02
    assert all(0 <= r.score < 0.3 for r in toxicity.score_toxicity(documents(spark, ODD), terms).collect())


def test_pages_follow_the_paths_of_their_host(spark):
    # Made-up pages of one host; the last has more text in its comments than in its article.
    page = '<body><nav>Menu</nav><div class="post-{0}"><h1>Head</h1><p>Te<b>xt</b> &amp; more {0}<p>of it</div><div class="talk">{1}</div>'
    htmls = [page.format(i, "well" * (i == 5) * 50) for i in range(6)] + [None, "", "<p>only"]
    rows = [(i, "http://a.example/x" if i < 6 else None, h) for i, h in enumerate(htmls)]
    out = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {i: f"Head Text & more {i} of it" for i in range(6)} | {6: "", 7: "", 8: "only"}


def test_text_beside_the_largest_container_is_kept(spark):
    # Made-up layouts, each on a host of its own.
    long, menu = "long text " * 60, '<div class="list"><a href="/a">One page</a> <a href="/b">Another page</a></div>'
    cases = {
        f'<article><h1>Head</h1><p>lead</p><div class="entry-content">{long}</div></article>': f"Head lead {long}",
        f'<article><h1>Head</h1><div><div class="entry">{long}</div></div></article><div class="end">Printed here</div>': f"Head {long}",
        f'{menu}<div><div class="one">{long}</div><div class="two">{long[:400]}</div></div>': f"{long}{long[:400]}",
        f'{menu}<div class="one">{long}</div>': long,
    }
    rows = [(i, f"http://{i}.example/{k}", f"<body>{html}") for i, html in enumerate(cases) for k in range(3)]
    out = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(out) == len(rows)
    assert {r.page_id: r.text for r in out} == {i: text.strip() for i, text in enumerate(cases.values())}


STORY = "The lead of this made-up story goes on for a while, as stories do. " * 4


@pytest.mark.parametrize("wrapper", ["no-sidebar", "has-sidebar", "content-sidebar-wrap", "ad-free", "elementor-widget-container", "comments-open"])
def test_layout_names_do_not_hide_an_article(wrapper):
    page = f"""<body><nav>Menu</nav><div class="{wrapper}"><article><h1>Head</h1><p>{STORY}</p></article><div class="sidebar">Popular</div></div>
        <div id="comments"><article class="comment-body">First! {STORY * 3}</article></div><footer>Imprint</footer></body>"""
    assert page_text.extract(page, []) == f"Head {STORY}".strip()


def test_self_closed_and_unclosed_elements_swallow_nothing():
    page = f"<body><main><header><h1>Top</h1></header><svg class='i'/><p>{STORY}<svg><title>icon</title></svg></p><button>More<p>The end</main></body>"
    assert page_text.extract(page, []) == f"Top {STORY}More The end"


def test_paths_of_a_host_reach_short_articles_but_no_block_named_by_id(spark):
    page = "<body><div class='content-sidebar-wrap'><div><h1>Head</h1><p>{}</p></div><div id='sidebar'>{}</div></div></body>"
    rows = [(i, "https://a.example/x", page.format(STORY, "Popular")) for i in range(5)] + [(9, "https://a.example/y", page.format("Short.", STORY))]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == f"Head {STORY}".strip() and found[9] == "Head Short."


def test_all_toxic_segments_equal_a_repeated_search_for_the_best():
    def best_first(scores, offset=0):
        sums = [(sum(scores[a : b + 1]), a, b) for a in range(len(scores)) for b in range(a, len(scores))]
        if not sums or max(sums)[0] <= 0:
            return []
        score, a, b = max(sums)
        return [*best_first(scores[:a], offset), (offset + a, offset + b, round(score, 6)), *best_first(scores[b + 1 :], offset + b + 1)]

    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.uniform(-1, 1) if rng.random() < 0.6 else -0.25 for _ in range(rng.randrange(25))]
        own = [(i, s) for i, s in enumerate(scores) if s != -0.25]
        found = toxicity.maximal_segments([i for i, _ in own], [s for _, s in own], -0.25)
        assert [(a, b, round(s, 6)) for a, b, s in found] == best_first(scores)


def test_scanning_for_segments_takes_linear_time():
    def seconds(n):
        # Each segment ends lower than the one before, so none joins another.
        start = time.process_time()
        assert len(toxicity.maximal_segments(list(range(0, 3 * n, 3)), [1.0] * n, -1.0)) == n
        return time.process_time() - start

    assert seconds(200_000) < 2
