"""The main text of web pages, by wrappers that are learned for each host.

Pages of a host come from few templates. A page is read as a tree of blocks, in which blocks
of one kind under the same parent count as one node, as in a list. Then, for each host:

1. Its most frequent tree is the reference, and every other tree is aligned with it by simple
   tree matching. Nodes without a partner are known by their path from the root, so layouts
   that are rarer on the host have slots of their own.
2. A node whose text is the same on nearly all pages belongs to the template. So does a single
   block that nearly all pages have in the same node, such as a menu beside the text.
3. The other nodes are slots. Those in navigation, headers, footers, sidebars, notices,
   adverts, forms and comments, by tag or by class and id, are not content. What lies in an
   article is content if the page has one; otherwise all slots left are.

Trees are few, so alignment is done once for each tree of a host, not for each page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.lineage import stored, written

#: What follows a tag's name. Quotes delimit a value only right after its equals sign.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*"""
#: Markup, in the order in which it is looked for: comments, elements whose content is no
#: text, declarations, and tags. Only a drawing can end within its own tag.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:{_ATTRIBUTES})(?<=/)>"
    rf"|<(script|style|noscript|template|svg|title|textarea|select|iframe|object)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr meta link".split())
#: Elements that end when one of the same kind or a block begins.
LOOSE = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset".split())
ASIDE_WORDS = frozenset("ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
                        "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = re.compile(r"(?:article|main)\b|.*[.](?:.*-)?(?:article|main|post|entry|story)\b")
ARTICLE_NAMES = frozenset("article main post entry story".split())
#: In a compound name such as with-sidebar, these say what else the page has.
BESIDE = frozenset("with without has no".split())
#: Elements whose ids are mostly anchors made from their own text. As labels, those would make
#: every heading the constant text of its own node.
ANCHORED = LOOSE | {"section"}
#: A text that this share of at least so many pages repeat belongs to the template.
TEMPLATE_SHARE, LEAST_PAGES = 0.9, 5


def read_names(tag: str, attributes: str) -> Iterator[str]:
    """The names that class, id and role give an element, without digits."""
    for attribute, *values in NAMED.findall(attributes):
        for name in "".join(values).lower().split():
            words = re.findall(r"[^\W\d_]+", name)
            anchor = attribute.lower() == "id" and tag in ANCHORED and (ASIDE_WORDS | ARTICLE_NAMES).isdisjoint(words)
            if words and not anchor:
                yield "-".join(words)


def read_page(source: str) -> tuple[str, list[int], list[str]]:
    """A page's tree, written as ``parent:label`` for each node, and its blocks of text with
    the node that each is in."""
    parents, labels, children = [-1], [""], [{}]
    path: list[tuple[str, int]] = []
    nodes, texts, pending = [], [], []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            nodes.append(path[-1][1] if path else 0)
            texts.append(text)

    at = 0
    for m in MARKUP.finditer(source):
        pending.append(source[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        end_block()
        # What a head may hold is no text, and anything else ends it, with or without a tag.
        if tag in ("head", "base"):
            continue
        if m[2]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if depth is not None:
                del path[depth:]
            continue
        if path and path[-1][0] in LOOSE and (tag in LOOSE or path[-1][0] == "p"):
            path.pop()
        if tag == "hr":
            continue
        label = ".".join([tag, *read_names(tag, m[4])])
        parent = path[-1][1] if path else 0
        node = children[parent].get(label)
        if node is None:
            node = children[parent][label] = len(labels)
            parents.append(parent)
            labels.append(label)
            children.append({})
        path.append((tag, node))
    pending.append(source[at:])
    end_block()
    return " ".join(f"{p}:{label}" for p, label in zip(parents[1:], labels[1:])), nodes, texts


def read_tree(tree: str) -> tuple[list[str], list[list[int]]]:
    labels, children = [""], [[]]
    for i, item in enumerate(tree.split()):
        parent, _, label = item.partition(":")
        labels.append(label)
        children.append([])
        children[int(parent)].append(i + 1)
    return labels, children


def align(tree: str, reference: str) -> dict[int, int]:
    """Nodes of ``tree`` with their partners in ``reference``, by simple tree matching: equal
    labels match, order is kept, and as many nodes as possible are matched."""
    (a_labels, a_children), (b_labels, b_children) = read_tree(tree), read_tree(reference)

    # Pairs that can match, parents before their children; pages can be nested too deep to recurse.
    pairs, below = [(0, 0)], {}
    for a, b in pairs:  # grows as it goes
        below[a, b] = [(i, j) for i in a_children[a] for j in b_children[b] if a_labels[i] == b_labels[j]]
        pairs += below[a, b]
    size: dict[tuple[int, int], int] = {}
    chosen: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for a, b in reversed(pairs):
        alike, columns = set(below[a, b]), b_children[b]
        before: list[tuple[int, list[tuple[int, int]]]] = [(0, [])] * (len(columns) + 1)
        for i in a_children[a]:
            now: list[tuple[int, list[tuple[int, int]]]] = [(0, [])]
            for k, j in enumerate(columns):
                best = max(before[k + 1], now[k], key=lambda x: x[0])
                if (i, j) in alike and before[k][0] + size[i, j] > best[0]:
                    best = before[k][0] + size[i, j], [*before[k][1], (i, j)]
                now.append(best)
            before = now
        size[a, b], chosen[a, b] = before[-1][0] + 1, before[-1][1]
    matched = [(0, 0)]
    for pair in matched:  # grows as it goes
        matched += chosen[pair]
    return dict(matched)


def slots_of(tree: str, reference: str) -> dict[int, int]:
    """The slot of each node of ``tree``: its partner in ``reference``, or else a negative
    number that stands for its path."""
    labels, children = read_tree(tree)
    partners = align(tree, reference)
    paths = [0] * len(labels)
    for parent, below in enumerate(children):
        for node in below:
            paths[node] = xxhash.xxh64_intdigest(f"{paths[parent]} {labels[node]}")
    return {node: partners.get(node, -1 - (path >> 1)) for node, path in enumerate(paths)}


def content_nodes(tree: str, template: set[int], varied: set[int]) -> list[bool]:
    """Which nodes of a tree hold content, given those that belong to the template and those
    whose text varies.

    A whole name such as sidebar always sets a node aside. A compound one such as
    content-sidebar does so unless the node is an article, holds the page's main element, or
    no varying text would be left.
    """
    labels, children = read_tree(tree)
    names = [label.split(".") for label in labels]
    main = ["main" in n for n in names]
    for node in reversed(range(len(labels))):
        main[node] = main[node] or any(main[n] for n in children[node])

    def is_aside(node: int, compounds: bool) -> bool:
        tag, *given = names[node]
        if tag in ("html", "body"):
            return False
        if not ASIDE_WORDS.isdisjoint(given):
            return True
        if not compounds or main[node] or tag == "article" or not ARTICLE_NAMES.isdisjoint(given):
            return False
        words = [set(name.split("-")) for name in given]
        return any(w & ASIDE_WORDS and not w & BESIDE for w in words)

    def kept(compounds: bool) -> list[bool]:
        inside, aside = [False] * len(labels), [False] * len(labels)
        for parent, below in enumerate(children):
            for node in below:
                inside[node] = inside[parent] or bool(ARTICLE.match(labels[node]))
                tag = names[node][0]
                heading = tag == "header" and inside[parent]
                aside[node] = aside[parent] or tag in ASIDE_TAGS and not heading or is_aside(node, compounds)
        article = any(i and not a for i, a in zip(inside, aside))
        return [not aside[n] and n not in template and (inside[n] or not article) for n in range(len(labels))]

    content = kept(True)
    return content if not varied or any(content[n] for n in varied) else kept(False)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees, nodes, texts, marks, seen, digests = [], [], [], [], [], []
        for source in batch.column("html"):
            tree, at, blocks = read_page(source.as_py() or "")
            by_node: dict[int, xxhash.xxh64] = {}
            for node, text in zip(at, blocks):
                by_node.setdefault(node, xxhash.xxh64()).update(text + "\n")
            trees.append(tree)
            nodes.append(at)
            texts.append(blocks)
            marks.append([xxhash.xxh64_intdigest(text) - 2**63 for text in blocks])
            seen.append(list(by_node))
            digests.append([h.intdigest() - 2**63 for h in by_node.values()])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(trees, pa.string()), pa.array(nodes, pa.list_(pa.int32())),
             pa.array(texts, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int64())), pa.array(seen, pa.list_(pa.int32())),
             pa.array(digests, pa.list_(pa.int64()))],
            names=["page_id", "url", "host", "tree", "nodes", "texts", "marks", "seen", "digests"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [slots_of(a.as_py(), b.as_py()) for a, b in zip(batch.column("tree"), batch.column("reference"))]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"),
                                          pa.array([list(p.items()) for p in pairs], pa.map_(pa.int32(), pa.int64()))],
                                         names=["host", "tree", "slots"])


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [content_nodes(tree.as_py(), set(template.as_py() or ()), set(varied.as_py() or ()))
                for tree, template, varied in zip(*(batch.column(c) for c in ("tree", "template", "varied")))]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(kept, pa.list_(pa.bool_())), batch.column("repeated")],
                                         names=["host", "tree", "content", "repeated"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Each row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored) with
    ``text``: the blocks of its content in order, joined by line breaks.

    White space in a block counts as one space, and character references are decoded. Null and
    empty pages have an empty text. Pages without a host share one.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    read = written(pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), "html").mapInArrow(
        _read, "page_id long, url string, host string, tree string, nodes array<int>, texts array<string>, marks array<long>, seen array<int>, digests array<long>"))
    trees = read.groupBy("host", "tree").count()
    references = trees.groupBy("host").agg(F.max_by("tree", F.struct("count", "tree")).alias("reference"))
    aligned = stored(trees.join(references, "host").mapInArrow(_align, "host string, tree string, slots map<int, long>"))
    # Copies of a page say nothing about the template, so each different page counts once.
    different = read.select("host", "tree", "nodes", "marks", "seen", "digests").distinct().join(aligned, ["host", "tree"])

    def counted(nodes: str, digests: str) -> DataFrame:
        """How many different pages have each text in each slot."""
        found = F.array_distinct(F.arrays_zip(F.col(nodes).alias("node"), F.col(digests).alias("digest")))
        found = different.select("host", "slots", F.inline(found))
        return (found.select("host", F.element_at("slots", F.col("node")).alias("slot"), "digest")
                .groupBy("host", "slot", "digest").count())

    slots = stored(counted("seen", "digests").groupBy("host", "slot").agg(F.sum("count").alias("pages"), F.max("count").alias("same"))
                   .where(F.col("pages") >= LEAST_PAGES))
    repeated = (counted("nodes", "marks").where(F.col("count") >= LEAST_PAGES * TEMPLATE_SHARE).join(slots, ["host", "slot"])
                .where(F.col("count") >= F.col("pages") * TEMPLATE_SHARE).groupBy("host", "slot").agg(F.collect_list("digest").alias("blocks")))
    # Each tree gets what concerns its own nodes, however much its host repeats elsewhere.
    aligned = aligned.withColumn("layout", F.xxhash64("tree"))
    known = aligned.select("host", "layout", F.explode("slots").alias("node", "slot")).join(slots.join(repeated, ["host", "slot"], "left"), ["host", "slot"])
    constant = F.col("same") >= F.col("pages") * TEMPLATE_SHARE
    known = known.groupBy("host", "layout").agg(
        F.collect_list(F.when(constant, F.col("node"))).alias("template"), F.collect_list(F.when(~constant, F.col("node"))).alias("varied"),
        F.map_from_entries(F.collect_list(F.when(F.col("blocks").isNotNull(), F.struct("node", "blocks")))).alias("repeated"))
    # Written, this table has a known size, and if it is small the pages need no shuffle.
    content = written(aligned.join(known, ["host", "layout"], "left").select("host", "tree", "template", "varied", "repeated").mapInArrow(
        _decide, "host string, tree string, content array<boolean>, repeated map<int, array<long>>"))
    blocks = F.expr("filter(texts, (t, i) -> content[nodes[i]] and not coalesce(array_contains(repeated[nodes[i]], marks[i]), false))")
    return read.join(content, ["host", "tree"]).select("page_id", "url", F.array_join(blocks, "\n").alias("text"))


def extract_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages, and its length."""
    texts = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
