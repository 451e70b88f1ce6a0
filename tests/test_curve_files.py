"""Published curve files: decimal commas, Latin-1, rejected lines, exact round trip."""

from __future__ import annotations

import os
from enerlake.sources.curve_files import read_curve_files, rejected_curve_lines

HEADER = "horodate;area_code;profile;power_band;n_points;total_wh;mean_wh;representativity;published_on\n"


def test_letters_outside_ascii(spark, scratch):
    # made-up curve lines
    good, bad = "2024-05-01T00:00:00+02:00;Évry;RÉS2;6-9;5460;431844;79,092;0,7416;2024-06-10", "2024-05-01;Évry;RÉS2;6-9;1;1;1;1;2024-06-10"
    for encoding in ("ISO-8859-1", "UTF-8"):
        path = os.path.join(scratch, f"{encoding}.csv")
        with open(path, "w", encoding=encoding) as f:
            f.write(HEADER + good + "\n" + bad + "\n")
        parsed = read_curve_files(spark, path, encoding=encoding)
        assert [(r["area_code"], r["profile"]) for r in parsed.where("reject_reason IS NULL").collect()] == [("Évry", "RÉS2")]
        assert [r["line_text"] for r in rejected_curve_lines(parsed).collect()] == [bad]
