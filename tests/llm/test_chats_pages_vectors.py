"""Chat, page and vector operators on small inputs made up for the tests."""

import hashlib

import numpy as np
import pytest

from editlake.llm.chats import escape, format_chats, read_back, unescape
from editlake.llm.html_text import extract_text, main_text
from editlake.llm.templates import Text, compile_template, parse
from editlake.llm import vectors
from editlake.llm.vectors import link_vectors


def test_template_folds_constants_and_renders():
    assert parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}no{% else %}c{% endif %}") == (Text("ab1c"),)
    render = compile_template("{% for m in messages %}{{ m.x }}{% if not loop.last %}, {% endif %}{% endfor %}", str.upper)
    assert "".join(p[0] for p in render([{"x": "a"}, {"x": "b"}]) if p) == "A, B"
    with pytest.raises(ValueError):
        parse("{{ messages.__class__() }}")


def test_chats_are_read_back(spark):
    # made-up turns that hold control strings, some already escaped
    texts = ["<|end|>", "<\\|turn|>", "</s>[INST] x [/INST]", "", None, "a <", "| b", "[\\/INST]"]
    rows = [(i % 3, i, ["user", "assistant", None][i % 3 if i > 3 else i % 2], t) for i, t in enumerate(texts)] + [(5, 0, "assistant", "hi")] * 2
    found = {r["conv_id"]: r for r in read_back(format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert sorted(found) == [0, 1, 2, 5]
    for conv_id, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(learnt)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert all(unescape(escape(t or "")) == (t or "") and "<|" not in escape(t or "") for t in texts)


def test_main_text_leaves_page_furniture():
    page = """<html><head><title>T</title></head><body class="no-sidebar"><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies, many of them, all the time.</div>
    <div id=content><h1>A &amp; B</h1><p>First,   with <b>bold</b><br>text.<p>Second &lt;p&gt;.<script>var x = "</p>";</script><ul><li>one<li>two</ul></div>
    <div class="comments"><p>I disagree, strongly, with all of this, every word.</p></div><form>Mail <input></form><footer>End</footer>"""
    assert main_text(page) == "A & B\nFirst, with bold text.\nSecond <p>.\none\ntwo"
    assert main_text("") == main_text("<nav>x</nav>") == "" and main_text("plain text") == "plain text"


def test_pages_without_html(spark):
    rows = extract_text(spark.createDataFrame([(1, "u", None), (2, None, "<p>é</p>")], "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in rows) == [(1, "", 0), (2, "é", 1)]


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    bases = draw.normal(size=(40, 16))
    rows = [(i, (bases[i % 40] + draw.normal(size=16) * draw.choice([0, 0.1, 0.3])).tolist(), i % 3) for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:400]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 3 == np.arange(400) % 3)
    smallest = np.arange(400)
    for _ in range(400):
        smallest = np.where(linked, smallest, 400).min(1)
    assert len(found) == len(rows)
    for i in range(400):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (linked[i].sum() - 1, smallest[i], smallest[i] == i)
    assert all(r["n_links"] == 0 and r["kept"] for i, r in found.items() if i >= 1000)
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_vectors_are_linked_across_tiles_and_sent_once_for_each(spark, monkeypatch):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(40, 16))[draw.integers(0, 40, 600)] + draw.normal(size=(600, 16)) * 0.2).astype(np.float32)
    x[300:320] = x[0]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(vectors, "TILE_VECTORS", 200)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    assert {r["vec_id"]: r["n_links"] for r in link_vectors(table).collect()} == dict(enumerate((linked.sum(1) - 1).tolist()))
