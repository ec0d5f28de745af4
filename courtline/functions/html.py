"""Lenient HTML reading for landed pages, with the results of the standard library's ``html.parser``.

These functions run inside Spark tasks (one call per page, batched through Arrow);
each returns plain Python values that the Spark side turns into nested columns.

Tree building is forgiving in the way scraped pages need: an end tag closes the
nearest open element of that name and is ignored when none is open, void elements
never nest, ``<script>``/``<style>`` bodies are raw text (so a quoted ``</p>`` inside
a script is not markup), and comments are kept as their own nodes so that tables
shipped inside comments can be read by parsing the comment text again.

Regular markup is read tag by tag with one pattern, which is several times faster than
``html.parser``. A page with anything else in it is read by ``html.parser`` as a whole.
Tables and table rows of plain cells are matched at once. Most of them are never looked at,
so their elements are built only on demand.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
])
RAW_TEXT_TAGS = frozenset(["script", "style"])
TABLE_PARTS = ("caption", "thead", "tbody", "tfoot")


class Node:
    # Without a link to the parent, a page's memory is free as soon as its tree is dropped.
    __slots__ = ("tag", "attrs", "children")
    #: Tags of the only elements that can be inside, or None if any can.
    holds = None

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def get(self, name, default=None):
        return self.attrs.get(name, default)

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self, tag=None):
        """Descendant elements in document order (not including self).

        With ``tag``, those inside elements that cannot hold that tag are left out.
        """
        stack = [self]
        while stack:
            item = stack.pop()
            if item is not self:
                yield item
            if (tag is None or item.holds is None or tag in item.holds) and item.children:
                stack += [c for c in reversed(item.children) if isinstance(c, Node)]

    def find_all(self, tag):
        return [n for n in self.iter(tag) if n.tag == tag]

    def find(self, tag):
        for n in self.iter(tag):
            if n.tag == tag:
                return n
        return None

    def element_children(self, tag=None):
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self):
        """Concatenated descendant text, leaving out comments and script/style bodies."""
        if len(self.children) == 1 and type(self.children[0]) is str:
            return self.children[0]
        parts = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                if item.tag in RAW_TEXT_TAGS:
                    continue
                stack.extend(reversed(item.children))
            elif type(item) is str:
                parts.append(item)
        return "".join(parts)


class Plain(Node):
    """An element of simple markup, whose children are built when they are first asked for.

    '<' and '>' stand in its markup only around tags, apart from a '>' in text.
    """

    __slots__ = ("markup", "built")

    def __init__(self, tag, attrs, markup):
        self.tag = tag
        self.attrs = attrs
        self.markup = markup
        self.built = None

    @property
    def children(self):
        if self.built is None:
            self.built = self.build()
        return self.built

    def split(self, tags, kind):
        """The elements of these tags that make up the markup, and the texts around them."""
        nodes, markup, at = [], self.markup, 0
        while (start := markup.find("<", at)) >= 0:
            nodes += _texts(markup[at:start])
            tag = next(t for t in tags if markup.startswith(t, start + 1))
            begin = markup.index(">", start) + 1
            end = markup.index(f"</{tag}>", begin)
            attributes = markup[start + 1 + len(tag):begin - 1]
            nodes.append(kind(tag, _attributes(attributes) if attributes else {}, markup[begin:end]))
            at = end + len(tag) + 3
        return nodes + _texts(markup[at:])


class Row(Plain):
    """A table row of nothing but cells with text and at most one link each."""

    __slots__ = ()
    holds = frozenset(["td", "th", "a"])

    def build(self):
        return _cell_nodes(self.markup)


class Section(Plain):
    """A head, body or foot of nothing but such rows, or a caption of plain text."""

    __slots__ = ()
    holds = Row.holds | {"tr"}

    def build(self):
        return self.split(("tr",), Row)


class Table(Plain):
    """A table of nothing but such sections."""

    __slots__ = ()
    holds = Section.holds | set(TABLE_PARTS)

    def build(self):
        return self.split(TABLE_PARTS, Section)


class Comment(str):
    """Text of an HTML comment; kept in the tree but left out of element text."""


def _close(open_nodes, tag):
    """Close the nearest open element of that name, and all within it."""
    for i in range(len(open_nodes) - 1, 0, -1):
        if open_nodes[i].tag == tag:
            del open_nodes[i:]
            return


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open_nodes = [self.root]
        self.comments = []

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.open_nodes.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def _add(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open_nodes[-1].children.append(node)
        return node

    def handle_endtag(self, tag):
        _close(self.open_nodes, tag)

    def handle_data(self, data):
        self.open_nodes[-1].children.append(data)

    def handle_comment(self, data):
        self.open_nodes[-1].children.append(Comment(data))
        self.comments.append(data)


_ATTRIBUTE = r"""[ \t\n\r\f]+([a-zA-Z_:][-\w:.]*)(?:=("[^"]*"|'[^']*'|[^\s"'=<>`]+))?"""
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.ASCII)
#: A start tag (name, attributes, slash), with its text and end tag if these follow at once, or
#: an end tag, a comment or a document type. Then the text up to the next '<'.
_MARKUP = re.compile(
    r"<(?:([a-zA-Z][-a-zA-Z0-9]*)((?:" + re.sub(r"\((?!\?)", "(?:", _ATTRIBUTE) + r")*)[ \t\n\r\f]*(/?)>(?:([^<]*)</\1>)?"
    r"|/([a-zA-Z][-a-zA-Z0-9]*)>|!--(?!-?>)(.*?)-->|![dD][oO][cC][tT][yY][pP][eE][^>]*>)([^<]*)",
    re.ASCII | re.DOTALL,
)
_PLAIN_ATTRIBUTES = r"""(?:[ \t\n\r\f]++[a-zA-Z_:][-\w:.]*+(?:=(?:"[^"<>]*+"|'[^'<>]*+'|[^\s"'=<>`]++))?+)*+[ \t\n\r\f]*+"""
_PLAIN_CELL = "<t(?:" + "|".join(
    rf"{x}{_PLAIN_ATTRIBUTES}>[^<]*+(?:<a{_PLAIN_ATTRIBUTES}>[^<]*+</a>[^<]*+)?+</t{x}>" for x in "dh"
) + ")"
_PLAIN_CELLS = f"(?:[^<]*+{_PLAIN_CELL})++[^<]*+"
_PLAIN_ROWS = f"(?:[^<]*+<tr{_PLAIN_ATTRIBUTES}>{_PLAIN_CELLS}</tr>)*+[^<]*+"
_PLAIN_SECTION = "(?:" + "|".join(
    f"<{tag}{_PLAIN_ATTRIBUTES}>{'[^<]*+' if tag == 'caption' else _PLAIN_ROWS}</{tag}>" for tag in TABLE_PARTS
) + ")"
#: What follows the start tag of a plain row or table: its content, its end tag, and the text up to the next '<'.
_PLAIN = {
    "tr": (Row, re.compile(f"({_PLAIN_CELLS})</tr>([^<]*+)", re.ASCII)),
    "table": (Table, re.compile(f"((?:[^<]*+{_PLAIN_SECTION})*+[^<]*+)</table>([^<]*+)", re.ASCII)),
}
#: In the markup of a plain row: tag, attributes and text of a cell, then "a", attributes and text of its link, and the text after that.
_CELLS = re.compile("<(t[dh])([^>]*+)>([^<]*+)(?:<(a)([^>]*+)>([^<]*+)</a>([^<]*+))?+")
_CELLS_AND_GAPS = re.compile(f"([^<]*+){_CELLS.pattern}</t[dh]>")
_ODD_COMMENT_END = re.compile(r"--(?:\s+|!)>")
_RAW_TEXT_END = {tag: re.compile(rf"</\s*{tag}", re.IGNORECASE) for tag in RAW_TEXT_TAGS}


@lru_cache(maxsize=4096)
def _attributes(text):
    """Attributes by lower-case name. Equal texts share one dictionary, which nobody changes."""
    return {name.lower(): unescape(value[1:-1] if value[:1] in ("'", '"') else value) for name, value in _ATTRIBUTES.findall(text)}


def _texts(text):
    return [unescape(text)] if text else []


def _cell_nodes(markup):
    """The children of a plain row, as ``_parse_regular`` would build them."""
    nodes = []
    for gap, tag, attributes, text, a, target, inner, after in _CELLS_AND_GAPS.findall(markup):
        cell = Node(tag, _attributes(attributes) if attributes else {})
        cell.children = _texts(text)
        if a:
            link = Node("a", _attributes(target) if target else {})
            link.children = _texts(inner)
            cell.children += [link, *_texts(after)]
        nodes += [*_texts(gap), cell]
    return nodes + _texts(markup[markup.rindex("</t") + len("</td>"):])


def _parse_regular(html):
    """As ``parse``, or None if the page holds more than regular markup."""
    root, comments = Node("#document", {}), []
    open_nodes, children = [root], root.children
    match, size = _MARKUP.match, len(html)
    at = html.find("<")
    if at < 0:
        at = size
    if at:
        children.append(unescape(html[:at]))
    while at < size:
        found = match(html, at)
        if found is None:
            return None
        start, attributes, slash, inner, end, comment, text = found.groups()
        at = found.end()
        if start:
            tag = start.lower()
            if tag in _PLAIN and inner is None and not slash:
                kind, pattern = _PLAIN[tag]
                plain = pattern.match(html, found.start(7))
                if plain:
                    children.append(kind(tag, _attributes(attributes) if attributes else {}, plain[1]))
                    at, text = plain.end(), plain[2]
                    if text:
                        children.append(unescape(text) if "&" in text else text)
                    continue
            node = Node(tag, _attributes(attributes) if attributes else {})
            children.append(node)
            if slash or tag in VOID_TAGS:
                if inner is not None:
                    at, text = found.end(4), inner
            elif tag in RAW_TEXT_TAGS:
                begin = found.start(7) if inner is None else found.start(4)
                close = _RAW_TEXT_END[tag].search(html, begin)
                if close is None or close.end() - close.start() != len(tag) + 2 or html[close.end():close.end() + 1] != ">":
                    return None
                if close.start() > begin:
                    node.children.append(html[begin:close.start()])
                at = html.find("<", close.end())
                if at < 0:
                    at = size
                text = html[close.end() + 1:at]
            elif inner is None:
                open_nodes.append(node)
                children = node.children
            elif inner:
                node.children.append(unescape(inner) if "&" in inner else inner)
        elif end:
            tag = end.lower()
            if open_nodes[-1].tag == tag:
                open_nodes.pop()
            else:
                _close(open_nodes, tag)
            children = open_nodes[-1].children
        elif comment is not None:
            if _ODD_COMMENT_END.search(comment):
                return None
            children.append(Comment(comment))
            comments.append(comment)
        if text:
            children.append(unescape(text) if "&" in text else text)
    return root, comments


def parse(html: str):
    """Parse a page into (root node, list of comment texts in document order)."""
    regular = _parse_regular(html or "")
    if regular is not None:
        return regular
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root, builder.comments


@lru_cache(maxsize=4096)
def _stat_of(attributes):
    return _attributes(attributes).get("data-stat")


@lru_cache(maxsize=1024)
def _stats_of(tags, attributes, wanted):
    """The data-stat of each cell of a plain row, None for those of other tags than ``wanted``."""
    return [_stat_of(text) if tag in wanted else None for tag, text in zip(tags, attributes)]


def _plain_cells(tr):
    """Tags, attributes, texts, link marks, link attributes and link texts of a plain row's cells, as columns."""
    tags, attributes, texts, links, targets, inners, afters = zip(*_CELLS.findall(tr.markup))
    if "&" in tr.markup:
        texts, inners, afters = (list(map(unescape, part)) for part in (texts, inners, afters))
    if "a" in links:
        texts = [text + inner + after for text, inner, after in zip(texts, inners, afters)]
    return tags, attributes, texts, links, targets, inners


def _text_by_stat(tr, tags=("th", "td"), linked=None):
    """Text of a row's cells by data-stat, the last of equal ones counting; then target and text of a link.

    That link is the first in the last cell whose data-stat is ``linked``; both are '' without one.
    """
    link = ("", "")
    if type(tr) is not Row:
        cells = {c.get("data-stat"): c for c in tr.iter() if c.tag in tags and c.get("data-stat") is not None}
        found = cells[linked].find("a") if linked in cells else None
        return {stat: c.text() for stat, c in cells.items()}, (found.get("href") or "", found.text()) if found is not None else link
    cell_tags, attributes, cells, links, targets, inners = _plain_cells(tr)
    stats = _stats_of(cell_tags, attributes, tags)
    texts = dict(zip(stats, cells))
    texts.pop(None, None)
    if linked in texts:
        last = max(i for i, stat in enumerate(stats) if stat == linked)
        if links[last]:
            link = (_href(targets[last]), inners[last])
    return texts, link


def _cells(tr):
    """(tag, data-stat, text, text of the first link or None) of each cell of a row."""
    if type(tr) is not Row:
        cells = [(c, c.find("a")) for c in tr.iter() if c.tag in ("th", "td")]
        return [(c.tag, c.get("data-stat"), c.text(), a.text() if a is not None else None) for c, a in cells]
    tags, attributes, texts, links, _, inners = _plain_cells(tr)
    return [*zip(tags, map(_stat_of, attributes), texts, (inner if a else None for a, inner in zip(links, inners)))]


def _href(attributes):
    """A link's target, read past the cache of ``_attributes``, as few links are alike."""
    return _attributes.__wrapped__(attributes).get("href") or ""


def _has_class(node, name):
    return name in node.classes()


def _rows(table, part=None):
    """Rows of a table in document order, or those of its parts with that tag."""
    if type(table) is not Table:
        return [tr for section in (table.find_all(part) if part else [table]) for tr in section.find_all("tr")]
    sections = [table.markup] if part is None else [x.partition(f"</{part}>")[0] for x in table.markup.split(f"<{part}")[1:]]
    return [_plain_row(row) for section in sections for row in section.split("<tr")[1:]]


def _plain_row(markup):
    attributes, _, cells = markup.partition(">")
    return Row("tr", _attributes(attributes) if attributes else {}, cells.partition("</tr>")[0])


def _tfoot_first_row(table):
    """(data-stat, text) pairs of the first footer row, or None without a footer row."""
    if type(table) is Table:
        row = table.markup.partition("<tfoot")[2].partition("</tfoot>")[0].partition("<tr")[2]
        return _text_by_stat(_plain_row(row), ("td",))[0] if row else None
    tfoot = table.find("tfoot")
    if tfoot is None:
        return None
    tr = tfoot.find("tr")
    if tr is None:
        return None
    return _text_by_stat(tr, ("td",))[0]


def _first_comment_table(comments, marker, table_id):
    for text in comments:
        if marker in text:
            root, _ = parse(text)
            for table in root.find_all("table"):
                if table.get("id") == table_id:
                    return table
            return None
    return None


def _triples(blocks):
    return [(team, stat, value) for team, stats in blocks.items() for stat, value in stats.items()]


def _four_factors(comments):
    """(row key, data-stat, text) of each cell of the four-factors table in a page's comments."""
    four = {}
    table = _first_comment_table(comments, "four_factors", "four_factors")
    if table is not None:
        for tr in _rows(table, "tbody"):
            cells = _cells(tr)
            key = next((link for tag, _, _, link in cells if tag == "th"), None)
            four["Unknown" if key is None else key.strip()] = {
                stat: text.strip() for tag, stat, text, _ in cells if tag == "td" and stat is not None
            }
    return _triples(four)


def four_factor_parts(html: str) -> dict:
    """Only the four factors of ``box_score_parts``."""
    return {"four_factors": _four_factors(parse(html)[1])}


def box_score_parts(html: str) -> dict:
    """Everything the team-game rows need from one box-score page.

    Returns teams (score-box anchors, trimmed), date_text, basic/advanced footer
    stats per team code, four-factor stats per row key, line-score cells per team
    and whether any basic totals table had a footer row.
    """
    root, comments = parse(html)
    teams = []
    date_text = None
    basic, advanced = {}, {}
    # Depth-first walk with an explicit stack (unclosed tags can nest very deeply),
    # carrying whether we are inside div.scorebox, a strong in it, or div.scorebox_meta.
    stack = [(child, False, False, False) for child in reversed(root.children) if isinstance(child, Node)]
    while stack:
        child, in_box, in_strong, in_meta = stack.pop()
        tag = child.tag
        if tag in RAW_TEXT_TAGS:
            continue
        if tag == "div":
            cls = child.classes()
            if in_meta and date_text is None:
                date_text = child.text().strip()
            in_box = in_box or "scorebox" in cls
            in_meta = in_meta or "scorebox_meta" in cls
        elif tag == "strong" and in_box:
            in_strong = True
        elif tag == "a" and in_strong:
            teams.append(child.text().strip())
        elif tag == "table":
            tid = child.get("id") or ""
            kind = None
            if tid.startswith("box-"):
                if tid.endswith("-game-basic"):
                    kind = basic
                elif tid.endswith("-game-advanced"):
                    kind = advanced
            if kind is not None:
                tokens = tid.split("-")
                row = _tfoot_first_row(child)
                if row is not None and len(tokens) > 1:
                    kind[tokens[1].upper()] = row
        # Plain tables and rows hold no other tables, divisions or bold text, and their links count only in bold text.
        if (in_strong or child.holds is None) and child.children:
            stack += [(c, in_box, in_strong, in_meta) for c in reversed(child.children) if isinstance(c, Node)]

    lines = {}
    table = _first_comment_table(comments, "line_score", "line_score")
    if table is not None:
        for tr in _rows(table):
            cells = _cells(tr)
            team = next((text for tag, stat, text, _ in cells if tag == "th" and stat == "team"), None)
            points = [text.strip() for tag, _, text, _ in cells if tag == "td"]
            if team is not None and len(points) >= 5:
                lines[team.strip()] = points
    return {
        "teams": teams,
        "date_text": date_text,
        "basic": _triples(basic),
        "advanced": _triples(advanced),
        "four_factors": _four_factors(comments),
        "line_score": [(team, cells) for team, cells in lines.items()],
        "has_basic": bool(basic),
    }


def schedule_parts(html: str) -> dict:
    """Game listings and every 'Box Score' anchor of a monthly schedule page."""
    root, _ = parse(html)
    links = []
    for a in root.find_all("a"):
        if "Box Score" in a.text():
            href = a.get("href")
            if href is not None:
                links.append(href)
    games = []
    for tr in root.find_all("tr"):
        cells = tr.find_all("th")
        date_th = next((th for th in cells if th.get("data-stat") == "date_game"), None)
        if date_th is None:
            continue
        visitor = home = box = None
        for td in tr.find_all("td"):
            stat = td.get("data-stat")
            if stat == "visitor_team_name" and visitor is None:
                visitor = td.text().strip()
            elif stat == "home_team_name" and home is None:
                home = td.text().strip()
        for a in tr.find_all("a"):
            if "Box Score" in a.text() and a.get("href") is not None:
                box = a.get("href")
                break
        games.append((date_th.text().strip(), visitor, home, box))
    return {"games": games, "box_links": links}


def season_index_links(html: str) -> list:
    """hrefs of anchors directly under th[scope=row][data-stat=season] whose class contains "left", in page order."""
    root, _ = parse(html)
    hrefs = []
    for th in root.find_all("th"):
        if th.get("scope") == "row" and "left" in (th.get("class") or "") and th.get("data-stat") == "season":
            for a in th.element_children("a"):
                href = a.get("href")
                if href is not None:
                    hrefs.append(href)
    return hrefs


def table_cells(html: str, table_id: str):
    """Long cells of the first table with that id, or None when the page lacks it.

    Columns are header cells with a non-empty data-stat (first label kept); each body
    row gives (row_number, stat, label, trimmed text, column index), the last cell
    winning for a repeated data-stat.
    """
    root, _ = parse(html)
    table = next((t for t in root.find_all("table") if t.get("id") == table_id), None)
    if table is None:
        return None
    labels = {}
    for tr in _rows(table, "thead"):
        for th in tr.find_all("th"):
            stat = th.get("data-stat")
            if stat and stat not in labels:
                labels[stat] = th.text().strip()
    index = {stat: i for i, stat in enumerate(labels)}
    cells = []
    for number, tr in enumerate(_rows(table, "tbody"), start=1):
        row = {}
        for cell in tr.iter():
            if cell.tag in ("th", "td"):
                stat = cell.get("data-stat")
                if stat in labels:
                    row[stat] = cell.text().strip()
        cells.extend((number, stat, labels[stat], value, index[stat]) for stat, value in row.items())
    return cells


def team_links(html: str) -> list:
    """(team code, name) of each linked team in the body of a season page's two tables, in page order."""
    root, _ = parse(html)
    found = []
    for table in root.find_all("table"):
        if table.get("id") not in ("per_game-team", "advanced-team"):
            continue
        for tr in _rows(table, "tbody"):
            for cell in tr.iter():
                if cell.tag in ("th", "td") and cell.get("data-stat") == "team":
                    for a in cell.find_all("a"):
                        code = re.search(r"/teams/([^/]+)/\d{4}\.html$", a.get("href") or "")
                        if code and a.text().strip():
                            found.append((code[1].upper(), a.text().strip()))
    return found


def player_parts(html: str) -> dict:
    """Date text, player rows and basic team totals of one box-score page.

    ``players`` holds (team, player id, basic, advanced) per player listed in a team's body
    rows. The last two map data-stat to text, with the link's text as ``player``, and are
    None where that table lacks the player. The last of repeated rows counts. ``totals``
    maps each team to the first footer row of its basic table.
    """
    root, _ = parse(html)
    date_text = None
    players: dict = {}
    totals = {}
    for node in root.iter("table"):
        if node.tag == "div" and date_text is None and _has_class(node, "scorebox_meta"):
            line = node.find("div")
            date_text = line.text().strip() if line is not None else None
        if node.tag != "table":
            continue
        place = re.fullmatch(r"box-([^-]+)-game-(basic|advanced)", node.get("id") or "")
        if not place:
            continue
        team, kind = place[1].upper(), place[2]
        for tr in _rows(node, "tbody"):
            stats, (href, name) = _text_by_stat(tr, linked="player")
            player = re.search(r"/players/(?:.*/)?([^/]+)\.html$", href)
            if player:
                stats.pop("", None)
                players.setdefault((team, player[1]), {})[kind] = stats | {"player": name}
        row = _tfoot_first_row(node) if kind == "basic" else None
        if row is not None:
            totals[team] = row
    return {
        "date_text": date_text,
        "players": [(team, player, rows.get("basic"), rows.get("advanced")) for (team, player), rows in players.items()],
        "totals": list(totals.items()),
    }


def table_columns(html: str) -> list:
    """Distinct (table id, data-stat, label) of a page's tables, those in comments included.

    Labels are those of header cells. A data-stat that only other cells have gets the label
    ''. The team code in an id like ``box-CODE-game-basic`` becomes ``*``.
    """
    root, comments = parse(html)
    found = {}
    for part in [root, *(parse(text)[0] for text in comments if "<table" in text.lower())]:
        for table in part.find_all("table"):
            if not table.get("id"):
                continue
            name = re.sub(r"^box-[^-]+-", "box-*-", table.get("id"))
            heads = [th for section in table.find_all("thead") for th in section.find_all("th") if th.get("data-stat")]
            labelled = {th.get("data-stat") for th in heads}
            found |= dict.fromkeys((name, th.get("data-stat"), th.text().strip()) for th in heads)
            cells = (c.get("data-stat") for c in table.iter() if c.tag in ("th", "td"))
            found |= dict.fromkeys((name, stat, "") for stat in cells if stat and stat not in labelled)
    return list(found)
