"""Made-up box-score pages for tests: invented teams and numbers, not real games."""

from __future__ import annotations

BASIC = ["fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct", "orb", "drb", "trb",
         "ast", "stl", "blk", "tov", "pf", "pts"]


def tfoot(cells: dict) -> str:
    tds = "".join(f'<td data-stat="{k}">{v}</td>' for k, v in cells.items())
    return f'<tfoot><tr><th data-stat="player">Team Totals</th>{tds}</tr></tfoot>'


def box_page(away="Alpha Owls", home="Beta Bears", codes=("AAA", "BBB"), date_line="7:30 PM, March 5, 2025",
             basic=None, advanced=True, line_cells=None, four=True, extra="", teams_html=None) -> str:
    basic = basic or {c: {k: str(10 + i) for i, k in enumerate(BASIC)} for c in codes}
    teams = teams_html if teams_html is not None else (
        f'<div><strong><a href="/t/{codes[0]}.html">{away}</a></strong></div>'
        f'<div><strong><a href="/t/{codes[1]}.html">{home}</a></strong></div>'
    )
    head = (
        '<html><head><script>var s = "<div class=\'scorebox\'></p>";</script></head><body>'
        f'<div class="scorebox">{teams}<div class="scorebox_meta"><div>{date_line}</div><div>Arena</div></div></div>'
    )
    line_cells = line_cells or {c: ["25", "25", "25", "25", "100"] for c in codes}
    rows = "".join(
        f'<tr><th data-stat="team"><a href="/t/{c}.html">{c}</a></th>' + "".join(f"<td>{x}</td>" for x in cells) + "</tr>"
        for c, cells in line_cells.items()
    )
    comments = f'<!--\n<table id="line_score"><tbody>{rows}</tbody></table>\n-->'
    if four:
        frows = "".join(
            f'<tr><th data-stat="team_id"><a href="/t/{c}.html">{c}</a></th><td data-stat="pace"> 97.5 </td>'
            f'<td data-stat="efg_pct"> .519 </td><td data-stat="tov_pct">13.1</td><td data-stat="orb_pct">21.3</td>'
            f'<td data-stat="ft_rate">.316</td><td data-stat="off_rtg">110.2</td></tr>'
            for c in codes
        )
        comments += f'<!--\n<table id="four_factors"><tbody>{frows}</tbody></table>\n-->'
    tables = ""
    for c, cells in basic.items():
        tables += f'<table id="box-{c}-game-basic"><tbody></tbody>{tfoot(cells)}</table>'
        tables += f'<table id="box-{c}-q1-basic">{tfoot({"pts": "1"})}</table>'
        if advanced:
            tables += f'<table id="box-{c}-game-advanced">{tfoot({"ts_pct": ".575", "def_rtg": "90.6"})}</table>'
    return head + comments + tables + extra + "<p>Unclosed paragraph<div>end</div></body></html>"
