"""Extract the main text of web pages with a graphical model over their element trees.

Every block element is content or not. What is seen of an element (tag, names in its
attributes, length and links of its text) depends on that alone, and the state of an element
depends on its parent's: sections may differ from it, paragraphs hardly ever do. In a tree, messages passed once up and once down give the exact
probability of each element being content. So a one-word paragraph is kept inside an article
and dropped inside a menu.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import map_batches
from ledgerflow.llm.page_tree import PageTree, parse
from ledgerflow.session import read_table


# Elements with which a new part of a page can begin.
SECTIONS = {"html", "body", "main", "article", "section", "div", "aside", "nav", "header", "footer", "form", "table", "td", "ul"}

WITNESS = 0.3


def seen(tree: PageTree) -> list[list[str]]:
    """The observed features of every element."""
    size, links = [0] * len(tree.tag), [0] * len(tree.tag)
    for element, text, linked in tree.texts:
        size[element] += len(text)
        links[element] += linked
    # Most bodies hold only sections; one with text or paragraphs of its own is often the article itself.
    holders = {element for element, _, _ in tree.texts} | {p for p, tag in zip(tree.parent, tree.tag) if tag not in SECTIONS}
    out = []
    for i, (tag, hints, n, linked) in enumerate(zip(tree.tag, tree.hints, size, links)):
        row = [f"tag {tag}", *(f"hint {hint}" for hint in hints)]
        if tag == "body":
            row = ["body of text" if i in holders else "body of sections"]
        if n:
            row += [f"size {min(4, int(math.log(n, 4)))}", f"links {(3 * linked) // n}"]
        out.append(row)
    return out


@dataclass(frozen=True)
class PageModel:
    """Log odds of features, and chances of a child's state given its parent's, for sections and other elements."""

    odds: dict[str, float]
    section: tuple[tuple[float, float], tuple[float, float]]
    other: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, tree: PageTree) -> list[float]:
        """The chance of each element being content, by sum-product message passing."""
        own = []
        for tag, row in zip(tree.tag, seen(tree)):
            # Paragraphs of one section look alike, so each is only part of a witness.
            weight = 1.0 if tag in SECTIONS else WITNESS
            odds = max(-30.0, min(30.0, weight * sum(self.odds.get(feature, 0.0) for feature in row)))
            own.append((1 / (1 + math.exp(odds)), 1 / (1 + math.exp(-odds))))
        moves = [self.section if tag in SECTIONS else self.other for tag in tree.tag]
        up = [(1.0, 1.0)] * len(own)  # message to the parent
        below = list(own)  # an element's features and its children's messages
        for i in range(len(own) - 1, 0, -1):
            (stay0, turn1), (turn0, stay1) = moves[i]
            b0, b1 = below[i]
            m0, m1 = stay0 * b0 + turn1 * b1, turn0 * b0 + stay1 * b1
            up[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
            p0, p1 = below[tree.parent[i]]
            p0, p1 = p0 * up[i][0], p1 * up[i][1]
            below[tree.parent[i]] = (p0 / (p0 + p1), p1 / (p0 + p1))
        whole = list(below)
        whole[0] = (1.0, 0.0)  # the page as such is not content
        for i in range(1, len(own)):
            (stay0, turn1), (turn0, stay1) = moves[i]
            p0, p1 = whole[tree.parent[i]]
            p0, p1 = p0 / max(up[i][0], 1e-300), p1 / max(up[i][1], 1e-300)  # without the element's own message
            b0, b1 = below[i][0] * (stay0 * p0 + turn0 * p1), below[i][1] * (turn1 * p0 + stay1 * p1)
            whole[i] = (b0 / (b0 + b1), b1 / (b0 + b1))
        return [content for _, content in whole]

    def text(self, page: str | None) -> str:
        """The page's content, one block a line."""
        if not page:
            return ""
        tree = parse(page)
        content = self.marginals(tree)
        return "\n".join(text for element, text, _ in tree.texts if content[element] > 0.5)


def train(pages: list[str], smoothing: float = 0.5) -> PageModel:
    """Count features and transitions in labelled pages.

    An element is labelled by its attribute ``data-content`` (1 or 0), or like its parent.
    """
    counts, totals = (Counter(), Counter()), [0, 0]
    moves = {section: [[1.0, 1.0], [1.0, 1.0]] for section in (True, False)}
    for tree in map(parse, pages):
        for i, row in enumerate(seen(tree)):
            state = tree.label[i] or 0
            counts[state].update(row)
            totals[state] += 1
            if i:
                moves[tree.tag[i] in SECTIONS][tree.label[tree.parent[i]] or 0][state] += 1
    rate = lambda state, feature: (counts[state][feature] + smoothing) / (totals[state] + 2 * smoothing)
    odds = {f: math.log(rate(1, f) / rate(0, f)) for f in {*counts[0], *counts[1]}}
    chances = lambda section: tuple((a / (a + b), b / (a + b)) for a, b in moves[section])
    return PageModel(odds, chances(True), chances(False))


# Names that page authors give to parts of a page, in class and id attributes.
CONTENT_NAMES = "article content post entry main story text body".split()
OTHER_NAMES = {
    "nav": "nav menu navigation navbar breadcrumb breadcrumbs pagination toc links", "header": "header top masthead banner logo",
    "footer": "footer bottom copyright legal", "aside": "sidebar aside widget related recommended popular trending tags",
    "div": "ad ads advert advertisement sponsored promo cookie consent notice popup modal overlay alert newsletter share social "
    "subscribe signup login search author-box disclaimer",
    "section": "comments comment replies discussion respond reviews", "form": "form search subscribe contact login",
}


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    """Pages made up for training: usual layouts with random text, content marked as such."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))

    def other() -> str:
        tag = rng.choice(list(OTHER_NAMES))
        name = rng.choice(OTHER_NAMES[tag].split())
        tag = tag if rng.random() < 0.6 else "div"
        named = f' {rng.choice(("class", "id"))}="{name}"' if tag in ("div", "section") or rng.random() < 0.5 else ""
        links = "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8)))
        head = f"<h{(h := rng.randint(1, 4))}>{words(1, 5)}</h{h}>"
        notes = "".join(f'<div class="{name}"><p>{words(1, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
        inner = rng.choice([
            f"<ul>{links}</ul>", words(3, 25), f"<p>{words(3, 40)}</p>", f"{head}<ul>{links}</ul>", f"{head}{notes}",
            f"{head}<p>{words(5, 60)}</p><p>{words(2, 40)}</p>", f"<div>{head}<p>{words(4, 30)}</p></div>",
        ])
        return f'<{tag}{named} data-content="0">{inner}</{tag}>'

    def block() -> str:
        items = "".join(f"<li>{words(1, 20)}</li>" for _ in range(rng.randint(1, 6)))
        cells = "".join(f"<tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr>" for _ in range(rng.randint(1, 4)))
        return rng.choices([
            f"<p>{words(1, 120)}</p>", f"<p>{words(1, 3)}</p>", f"<h{(h := rng.randint(2, 4))}>{words(1, 8)}</h{h}>", f"<ul>{items}</ul>",
            f"<blockquote><p>{words(5, 40)}</p></blockquote>", f'<p>{words(5, 40)} <a href="#">{words(1, 4)}</a></p>',
            f"<table>{cells}</table>", f"<pre>{words(5, 40)}</pre>", f"<div>{words(3, 60)}</div>",
        ], [12, 3, 2, 1, 1, 2, 0.5, 0.5, 1])[0]

    def page() -> str:
        inner = [f"<h1>{words(2, 12)}</h1>", *(block() for _ in range(rng.randint(1, 14)))]
        for _ in range(rng.choice((0, 0, 1, 2))):
            inner.insert(rng.randint(1, len(inner)), other())
        if rng.random() < 0.1:
            return f'<html><body data-content="1">{"".join(inner)}{other()}</body></html>'
        tag = rng.choice(("article", "article", "div", "main", "section"))
        named = f' class="{rng.choice(CONTENT_NAMES)}"' if tag in ("div", "section") or rng.random() < 0.4 else ""
        body = f'<{tag}{named} data-content="1">{"".join(inner)}</{tag}>'
        if rng.random() < 0.4:
            body = f'<{rng.choice(("div", "main"))} class="{rng.choice(("wrapper", "container", "page", "row"))}">{body}{other()}</div>'
        return "<html><body>" + "".join(other() for _ in range(rng.randint(1, 4))) + body + "".join(other() for _ in range(rng.randint(1, 4)))

    def bare() -> str:
        """A page whose text stands in no part of its own: plain text, or blocks, at times between a menu and a footer."""
        if rng.random() < 0.3:
            return f'<body data-content="1">{words(1, 400)}'
        heading = f"<h1>{words(1, 12)}</h1>" if rng.random() < 0.7 else ""
        before, after = (other() if rng.random() < 0.5 else "" for _ in range(2))
        return f'<body data-content="1">{before}{heading}{"".join(block() for _ in range(rng.randint(1, 14)))}{after}'

    def stray() -> str:
        """A page with a line of its own beside the article."""
        line = rng.choice((f'<h1 data-content="0">{words(1, 5)}</h1>', f'<p data-content="0">{words(1, 12)}</p>'))
        return f'<html><body>{line}{other()}<article data-content="1">{"".join(block() for _ in range(rng.randint(2, 14)))}</article>{other()}'

    return [page() for _ in range(count)] + [bare() for _ in range(count)] + [stray() for _ in range(count // 20)]


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``, whole however long; other columns are ignored. The
    text is empty for NULL, for an empty page, and for one without content. By default the
    model is trained on :func:`labelled_pages`.
    """
    model = model or train(labelled_pages())

    def extract(columns):
        return {"page_id": columns["page_id"], "url": columns["url"], "text": [model.text(page) for page in columns["html"]]}

    return map_batches(pages.select("page_id", "url", "html"), extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))
