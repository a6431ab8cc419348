"""The main text of web pages, by inference on the tree of their elements.

Every block element, and every run of text in one, is a node that is either
content or not. A node's own look speaks for one of the two, and so does its
parent: an article's paragraphs are content whatever their length, and a
comment section's are not. Sum-product messages, first from the leaves upward,
then from the root downward, give each node's probability given all of the page.

The weights are trained on pages whose markup says where the article is.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that training reads at most.
TRAINING_PAGES = 200
#: Characters from which on a page is left out of training, which bounds what the driver holds.
LONGEST = 100_000

_NAME = r"[a-zA-Z][a-zA-Z0-9:-]*"
_TOKEN = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)({_NAME})|<[!?/][^>]*+>", re.S)
#: What follows a tag's name; quotes only count at the start of a value.
_TAG_REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_WORD_ENDS = re.compile("[^a-zA-Z0-9]+|(?<=[a-z])(?=[A-Z])")

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Formulas are part of the sentence they stand in.
_INLINE |= frozenset(
    "math annotation annotation-xml maction maligngroup malignmark menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Inline elements that keep what stands before and after them apart.
_APART = frozenset("br mspace mtd".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_UNSEEN = frozenset("script style template noscript svg title textarea select iframe object canvas".split())
_CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An element of the first kind ends an open one of the second, up to the third.
_ENDS = {t: (frozenset(e.split()), frozenset(u.split())) for t, e, u in [("li", "li", "ul ol menu"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("tr", "tr td th", "table"), ("td", "td th", "tr table"), ("th", "td th", "tr table")]}

_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
_CONTENT_TAGS = frozenset("article main".split())
_OTHER_TAGS = frozenset("nav aside footer header form menu dialog button".split())
_CONTENT_NAMES = frozenset("article content main post entry story body text".split())
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer form header login menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply search share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say how an element is laid out, not what it holds: an "ad-box" is an ad.
_LAYOUT_NAMES = frozenset("area articles bar block body bottom box button buttons col column container content group icons inner item items left link links list main media message outer panel posts primary results right row secondary section slot stories text top unit widgets wrap wrapper".split())
#: What a class is about after these words is not what its element is.
_ABOUT = frozenset("has no with without".split())

#: What training starts from, and stays close to where pages say nothing: the weight of each sign of content.
PRIOR = {
    "content tag": 12.0,
    "other tag": -16.0,
    "content name": 6.0,
    "other name": -16.0,
    "other id": -4.0,
    "root": 0.0,
    "text": -0.5,
    "length": 2.0,
    "links": -2.0,
    "sentence": 0.5,
    "same as parent": 5.0,
}
#: Elements that hold the whole page say nothing about their children.
_WHOLE = frozenset(("", "html", "body"))
_OTHER = frozenset(("other tag", "other name"))
_CONTENT = frozenset(("content tag", "content name"))


@dataclass
class Node:
    parent: int
    tag: str
    signs: dict[str, float]
    text: str = ""
    #: An article that stands in no aside or the like is content whatever it holds.
    known: bool = False


def _names_other(token: str) -> bool:
    """Whether a class, role or id names something else than content, by its last word that isn't about layout."""
    words = [w.lower() for w in _WORD_ENDS.split(token) if w]
    while len(words) > 1 and (words[-1] in _LAYOUT_NAMES or not words[-1].isalpha()):
        words.pop()
    return bool(words) and words[-1] in _OTHER_NAMES and words[0] not in _ABOUT


def _only_other(token: str) -> bool:
    """Whether a class has no word besides those for layout and for what isn't content."""
    words = {w.lower() for w in _WORD_ENDS.split(token) if w}
    return not words.isdisjoint(_OTHER_NAMES) and words <= _OTHER_NAMES | _LAYOUT_NAMES | _CONTENT_NAMES


def _values(attributes: str) -> dict[str, list[str]]:
    return {name.lower(): value.strip("\"'").split() for name, value in reversed(_ATTRIBUTE.findall(attributes))}


def _kinds(attributes: str) -> list[str]:
    values = _values(attributes)
    return values.get("class", []) + values.get("role", [])


@lru_cache(maxsize=20_000)
def _element_signs(tag: str, attributes: str) -> dict[str, float]:
    signs = {}
    if tag in _CONTENT_TAGS:
        signs["content tag"] = 1.0
    if tag in _OTHER_TAGS:
        signs["other tag"] = 1.0
    kinds, ids = _kinds(attributes), _values(attributes).get("id", [])
    if any(map(_names_other, kinds)):
        signs["other name"] = 1.0
        return signs
    if any(map(_names_other, ids)):
        signs["other id"] = 1.0
        ids = []
    if any(w.lower() in _CONTENT_NAMES for token in kinds + ids for w in _WORD_ENDS.split(token)):
        signs["content name"] = 1.0
    return signs


def _signs_within(tag: str, attributes: str, above: Iterable[Node]) -> dict[str, float]:
    """An element's signs. In content an id is an anchor: a heading "Search" has the id "search".

    A paragraph's class may name its topic there, such as "market-share".
    """
    signs = _element_signs(tag, attributes)
    if signs.keys() & {"other id", "other name"} and any(not _CONTENT.isdisjoint(n.signs) for n in above):
        dropped = {"other id"}
        if tag in _TEXT_TAGS and not any(map(_only_other, _kinds(attributes))):
            dropped.add("other name")
        return {k: v for k, v in signs.items() if k not in dropped}
    return signs


def parse(page: str) -> list[Node]:
    """The page's block elements and runs of text; parents come before their children."""
    nodes = [Node(-1, "", {"root": 1.0})]
    open_, run, linked, in_link, at = [0], [], 0, False, 0

    def add_text(piece: str) -> None:
        nonlocal linked
        run.append(piece)
        linked += len(piece) if in_link else 0

    def end_run() -> None:
        nonlocal linked
        if run:
            raw = "".join(run)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                signs = {"text": 1.0, "length": min(len(text), 200) / 200, "links": min(1.0, linked / len(text)), "sentence": float(text[-1] in ".!?")}
                nodes.append(Node(open_[-1], "", signs, text))
            run.clear()
            linked = 0

    def close(tags: frozenset[str], until: frozenset[str]) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            tag = nodes[open_[depth]].tag
            if tag in tags:
                del open_[depth:]
                return
            if tag in until:
                return

    while match := _TOKEN.search(page, at):
        if match.start() > at:
            add_text(page[at : match.start()])
        at = match.end()
        slash, name = match.groups()
        if name is None:
            continue
        rest = _TAG_REST.match(page, at)
        if not rest:  # no tag ends from here on
            at = match.start()
            break
        attributes, at = rest[1], rest.end()
        name = name.lower()
        if name in _INLINE:
            if name == "a":
                in_link = not slash
            elif name in _APART:
                run.append(" ")
            continue
        if name in _UNSEEN:
            if not slash and not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        end_run()
        in_link = False
        if slash:
            close(frozenset((name,)), frozenset())
            continue
        if name in _CLOSES_P:
            close(frozenset("p"), _CLOSES_P)
        elif name in _ENDS:
            close(*_ENDS[name])
        if name not in _VOID:
            known = name in _CONTENT_TAGS and all(_OTHER.isdisjoint(nodes[i].signs) for i in open_)
            nodes.append(Node(open_[-1], name, _signs_within(name, attributes, (nodes[i] for i in open_)), known=known))
            open_.append(len(nodes) - 1)
    if at < len(page):
        add_text(page[at:])
    end_run()
    return nodes


def _tie(node: Node, parent: Node) -> int:
    """How strongly a node goes with its parent.

    Not at all if the parent holds the whole page or the node is an advert or
    the like, which also stand in articles; but what is inside of those hardly
    ever is content.
    """
    if parent.tag in _WHOLE or not _OTHER.isdisjoint(node.signs):
        return 0
    return 1 if _OTHER.isdisjoint(parent.signs) else 3


@dataclass
class Model:
    weights: dict[str, float] = field(default_factory=lambda: dict(PRIOR))

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[float]]:
        """P(content) of each node, and P(same as its parent), by one pass up and one down the tree."""
        weights = self.weights
        strengths = [math.exp(tie * weights["same as parent"]) for tie in range(4)]
        ties = [strengths[_tie(n, nodes[n.parent])] for n in nodes]
        # odds are kept as pairs (not content, content) that add up to 1
        own = []
        for node in nodes:
            p = 1 / (1 + math.exp(-sum(weights[k] * v for k, v in node.signs.items())))
            own.append([0.0, 1.0] if node.known else [1 - p, p])
        upward = [(0.5, 0.5)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            alike = ties[i]
            no, yes = own[i]
            a, b = no * alike + yes, no + yes * alike
            upward[i] = a, b = a / (a + b), b / (a + b)
            parent = own[nodes[i].parent]
            no, yes = parent[0] * a, parent[1] * b
            parent[0], parent[1] = no / (no + yes), yes / (no + yes)
        content, same = [own[0][1]] * len(nodes), [1.0] * len(nodes)
        for i in range(1, len(nodes)):
            above = content[nodes[i].parent]
            # what the parent is held for without this node's own message
            a, b = (1 - above) / upward[i][0], above / upward[i][1]
            alike = ties[i]
            no, yes = own[i]
            both, neither, mixed = b * yes * alike, a * no * alike, a * yes + b * no
            total = both + neither + mixed
            content[i] = (both + a * yes) / total
            same[i] = (both + neither) / total
        return content, same

    def main_text(self, page: str | None) -> str:
        nodes = parse(page or "")
        content, _ = self.marginals(nodes)
        return "\n".join(n.text for n, p in zip(nodes, content) if n.text and p >= 0.5)


def marked_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes are content by the page's own markup: those in an article but not in its asides; None without an article."""
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        if node.tag == "article":
            inside[i] = True
        else:
            inside[i] = inside[node.parent] and _OTHER.isdisjoint(node.signs)
    return inside if any(inside) else None


def fit(pages: list[str], rounds: int = 40, rate: float = 4.0, pull: float = 0.01) -> Model:
    """Raise the likelihood of the marked labels, with the weights pulled towards ``PRIOR``.

    Each page is also seen with the tags of its articles hidden, so that the
    text itself and the tree have to speak.
    """
    seen = []
    for page in pages:
        nodes = parse(page)
        if labels := marked_labels(nodes):
            hidden = [Node(n.parent, n.tag, {k: v for k, v in n.signs.items() if k != "content tag"}, n.text) for n in nodes]
            seen += [(nodes, labels), (hidden, labels)]
    model = Model()
    size = sum(len(nodes) for nodes, _ in seen)
    for _ in range(rounds if seen else 0):
        slope = {k: pull * (PRIOR[k] - w) for k, w in model.weights.items()}
        for nodes, labels in seen:
            content, same = model.marginals(nodes)
            for i, node in enumerate(nodes):
                error = (labels[i] - content[i]) / size
                for k, v in node.signs.items():
                    slope[k] += error * v
                tie = _tie(node, nodes[node.parent])
                slope["same as parent"] += tie * ((labels[i] == labels[node.parent]) - same[i]) / size
        for k, s in slope.items():
            model.weights[k] += rate * s
    return model


def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> Model:
    """A model from at most ``limit`` pages with an article element, shorter than ``LONGEST``, chosen by a hash."""
    marked = pages.where(F.col("html").contains("<article") & (F.length("html") < LONGEST)).select("html", F.xxhash64("page_id", "html").alias("key"))
    # keys first, so that no task sends pages which aren't used
    chosen = [r.key for r in marked.select("key").distinct().orderBy("key").limit(limit).collect()]
    return fit([r.html for r in marked.where(F.col("key").isin(chosen)).dropDuplicates(["key"]).orderBy("key").collect()])


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, one line for each block; empty if there is none.

    White space within a block becomes one space. Null pages count as empty.
    Repeated rows return as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                texts = pa.array([model.main_text(p) for p in rows["html"].to_pylist()], pa.string())
                yield pa.record_batch([rows["page_id"], rows["url"], texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
