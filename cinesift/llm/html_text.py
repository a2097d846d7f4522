"""Main text of web pages by a tree-structured graphical model over their elements.

Every element is content, an aside (menu, advert, form, comments ...) or the frame that holds both.
Its own features speak for one of them, and so does the state of its parent; summing over all
labellings by messages up and down the tree gives each element's probability. The potentials are
learnt from counts over labelled pages. Pages that mark their article with
``<article>`` or ``<main>`` label themselves, so no annotation is needed to train.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser
from operator import mul, truediv

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text no browser shows as text of the page.
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "textarea", "select", "svg", "object",
          "annotation", "annotation-xml", "iframe", "canvas", "audio", "video"}
#: Elements that can stand in a head, with and without content; any other, or text, ends a head that is still open.
HEAD_PARTS = {"title", "style", "script", "noscript", "template", "noframes"}
HEAD_TAGS = {"html", "head", "meta", "link", "base", "basefont", "bgsound"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run within a line; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "math", "semantics", "mi", "mn", "mo", "ms", "mtext", "mrow", "mfrac", "mroot", "msqrt",
          "msub", "msup", "msubsup", "munder", "mover", "munderover", "mstyle", "mpadded", "menclose", "mspace"}
#: A start tag ends open elements of these names, up to the nearest of the others.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
#: Words in class, id or role that tell what a part of a page is for.
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|copyright|disqus|footer|form|gdpr|"
    r"header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|"
    r"respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget)(?![a-z])")
CONTENT_WORDS = re.compile(r"(?:^|[^a-z])(?:article|body|content|entry|main|post|story|text)(?![a-z])")
_TITLE_PART = re.compile(r"(?:^|[^a-z])(?:entry|article|post|page)[-_]?header(?![a-z])")

FRAME, APART, CONTENT = STATES = range(3)
#: How well each state explains a part whose role is known by its name, whatever the labelled pages hold.
KNOWN_ROLES = {"article": (0.01, 0.001, 1.0), "aside": (1e-6, 1.0, 1e-6), "aside word": (1e-6, 1.0, 1e-6),
               "header": (0.05, 1.0, 0.01), "content word": (0.3, 0.1, 1.0)}
#: What explains an element, and which state follows which, where no labelled page tells it: text is content unless it
#: is mostly links.
UNTRAINED = {(0, "p"): (0.1, 0.3, 1.0), (0, "heading"): (0.1, 0.3, 1.0), (1, "no links"): (0.1, 0.3, 1.0),
             (1, "some links"): (0.2, 0.5, 1.0), (1, "linked"): (0.3, 1.0, 0.1)}
UNTRAINED_STEPS = ((0.4, 0.3, 0.3), (0.01, 0.98, 0.01), (0.01, 0.09, 0.9))
#: Share that every feature and every next state gets beside what was counted.
LEAST_SHARE, LEAST_STEP = 0.1, 0.001


class _Tree(HTMLParser):
    """Elements in page order with their parent, and the runs of text between block borders."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.hints, self.parents = ["page"], [""], [-1]
        self.open = [0]
        self.open_names: Counter = Counter()
        self.hidden: list[str] = []
        self.run: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.linked = 0
        self.links = [0]
        self.sizes = [0]

    def _end_block(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.blocks.append((self.open[-1], text))
            self.run = []

    def _close(self, depth: int) -> None:
        self._end_block()
        self.open_names.subtract(self.names[i] for i in self.open[depth:])
        del self.open[depth:]

    def _close_nearest(self, names: set[str], within: set[str] | tuple = ()) -> None:
        """Close the innermost open element of these names, but none around one of ``within``."""
        if any(self.open_names[name] for name in names):
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.names[self.open[depth]]
                if name in names:
                    self._close(depth)
                if name in names or name in within:
                    break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` is a comment up to the next ``>``, whatever it holds."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            in_head = self.hidden == ["head"]
            if tag in HEAD_PARTS if in_head else tag == self.hidden[-1]:
                self.hidden.append(tag)
            ends_head = in_head and tag not in HEAD_PARTS | HEAD_TAGS or self.hidden[0] == "head" and tag == "body"
            if not ends_head:
                return
            self.hidden = []
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.run.append(" ")
        elif tag == "a":
            self.linked += 1
        elif tag == "hr":
            self._end_block()
        elif tag not in INLINE and tag not in VOID:
            self._end_block()
            if self.names[self.open[-1]] == "p":
                self._close(len(self.open) - 1)
            if tag in CLOSES:
                self._close_nearest(*CLOSES[tag])
            self.linked = 0
            self.parents.append(self.open[-1])
            self.open.append(len(self.names))
            self.open_names[tag] += 1
            self.names.append(tag)
            self.hints.append(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower())
            self.links.append(0)
            self.sizes.append(0)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            elif tag == "head" == self.hidden[0]:
                self.hidden = []
        elif tag == "a":
            self.linked = max(0, self.linked - 1)
        elif tag not in INLINE and tag not in VOID:
            self._close_nearest({tag})

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.run.append(data)
            if size := len(data.strip()):
                self.sizes[self.open[-1]] += size
                self.links[self.open[-1]] += size * bool(self.linked)


def parse_page(html: str) -> _Tree:
    """Elements and text blocks of a page; markup errors are repaired as far as blocks go."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree._end_block()
    return tree


def _role(name: str, hint: str) -> str:
    if name in ARTICLE:
        return "article"
    if name in ASIDE:
        return "aside"
    if hint and ASIDE_WORDS.search(hint):
        return "aside word"
    if hint and CONTENT_WORDS.search(hint):
        return "content word"
    return "header" if name == "header" else "heading" if re.fullmatch("h[1-6]", name) else name if name == "p" else ""


def element_features(tree: _Tree) -> list[tuple[str, str]]:
    """Role of each element, and how much of its own text is linked; empty where it tells nothing.

    The class of a page's body, or of an element around the article, describes the page and not a part of
    it ("has-sidebar"). The same holds inside an article for the header that holds its title.
    """
    out, hints, cleared = [], list(tree.hints), {0}
    for i in range(len(hints) - 1, 0, -1):
        if tree.names[i] in ARTICLE | {"body"}:
            above = i if tree.names[i] == "body" else tree.parents[i]
            while above not in cleared and above > 0:
                hints[above] = ""
                cleared.add(above)
                above = tree.parents[above]
    inside = [name in ARTICLE for name in tree.names]
    for i in range(1, len(hints)):
        inside[i] = inside[i] or inside[tree.parents[i]]
        if tree.names[i] in ("h1", "h2") and inside[i] and _TITLE_PART.search(hints[tree.parents[i]]):
            hints[tree.parents[i]] = ""
    for name, hint, size, linked in zip(tree.names, hints, tree.sizes, tree.links):
        links = "" if not size else "linked" if linked > 0.6 * size else "some links" if linked else "no links"
        out.append((_role(name, hint), links))
    return out


def marked_labels(tree: _Tree, features: list[tuple[str, str]]) -> list[int] | None:
    """State of each element by the marked article and the asides; None if no article is marked."""
    if not ARTICLE.intersection(tree.names):
        return None
    labels: list[int] = []
    for (role, _), parent in zip(features, tree.parents):
        above = labels[parent] if parent >= 0 else FRAME
        labels.append(APART if role in ("aside", "aside word") else CONTENT if role == "article" else above)
    return labels


class ContentModel:
    """Potentials of features by state, and of states by the parent's state, from counts by (kind, value, state)."""

    def __init__(self, counts: Counter) -> None:
        def shares(kind: int, value: str) -> tuple[float, ...]:
            totals = [sum(n for (k, _, s), n in counts.items() if (k, s) == (kind, state)) for state in STATES]
            return tuple(counts[kind, value, s] / max(1, totals[s]) + LEAST_SHARE for s in STATES)

        own = {(k, v): shares(k, v) for k, v, _ in counts if k < 2} or UNTRAINED
        self.own = own | {(0, r): p for r, p in KNOWN_ROLES.items()}
        self.follow = []
        for above in STATES:
            seen = [counts[2, str(above), s] for s in STATES]
            total = sum(seen)
            self.follow.append(tuple(n / total + LEAST_STEP for n in seen) if total else UNTRAINED_STEPS[above])

    def marginals(self, parents: list[int], features: list[tuple[str, str]]) -> list[float]:
        """Probability of being content of each element, by messages from the leaves up and back down."""
        (ff, fa, fc), (af, aa, ac), (cf, ca, cc) = self.follow
        belief, message = [], [(1.0, 1.0, 1.0)] * len(parents)
        for own in features:
            f = a = c = 1.0
            for known in map(self.own.get, enumerate(own)):
                if known:
                    f, a, c = f * known[0], a * known[1], c * known[2]
            belief.append((f, a, c))
        for i in range(len(parents) - 1, 0, -1):
            f, a, c = belief[i]
            up = f * ff + a * fa + c * fc, f * af + a * aa + c * ac, f * cf + a * ca + c * cc
            message[i] = up
            belief[parents[i]] = _scaled(*map(mul, belief[parents[i]], up))
        for i in range(1, len(parents)):
            f, a, c = map(truediv, belief[parents[i]], message[i])  # all that the parent knows from elsewhere
            down = f * ff + a * af + c * cf, f * fa + a * aa + c * ca, f * fc + a * ac + c * cc
            belief[i] = _scaled(*map(mul, belief[i], down))
        return [c / (f + a + c) for f, a, c in belief]


def _scaled(f: float, a: float, c: float) -> tuple[float, float, float]:
    most = max(f, a, c)
    return max(f / most, 1e-200), max(a / most, 1e-200), max(c / most, 1e-200)


def main_text(html: str, model: ContentModel) -> str:
    """The page's content blocks in order, one a line."""
    tree = parse_page(html)
    shares = model.marginals(tree.parents, element_features(tree))
    return "\n".join(text for element, text in tree.blocks if shares[element] >= 0.5)


def _counts(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in pages:
        for html in batch.column(0).to_pylist():
            tree = parse_page(html)
            features = element_features(tree)
            if labels := marked_labels(tree, features):
                for own, parent, label in zip(features, tree.parents, labels):
                    counts.update((k, v, label) for k, v in enumerate(own) if v)
                    if parent >= 0:
                        counts[2, str(labels[parent]), label] += 1
    keys = list(counts)
    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.string()),
                                      pa.array([k[2] for k in keys], pa.int32()), pa.array(counts.values(), pa.int64())],
                                     ["kind", "value", "label", "n"])


def train_content_model(pages: DataFrame, max_pages: int = 5000) -> ContentModel:
    """Count features and states over at most ``max_pages`` pages, those with the smallest hash of their html."""
    sample = pages.where("html is not null").select("html", F.xxhash64("html").alias("h"))
    limit = sample.select("h").orderBy("h").limit(max_pages).agg(F.max("h")).first()[0]
    counts = (sample.where(F.col("h") <= limit).select("html").mapInArrow(_counts, "kind int, value string, label int, n bigint")
              .groupBy("kind", "value", "label").agg(F.sum("n").alias("n")).collect())  # some dozens of rows
    return ContentModel(Counter({(r.kind, r.value, r.label): r.n for r in counts}))


def _extract(batches: Iterator[pa.RecordBatch], model: ContentModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html, model) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page, empty if there is none.

    Null html counts as empty. Repeated rows give a row each; other columns are ignored.
    """
    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce("html", F.lit("")))
            .mapInArrow(partial(_extract, model=model), "page_id bigint, url string, text string, n_chars bigint"))
