"""Every batch job against its reference SQL, on the smallest tables and on the odd ones.

The odd tables carry NULL keys and labels, repeated rows, repeated keys,
case and white-space variants, and unknown references.
"""

from __future__ import annotations

import pytest
from tests.conftest import duck
from wellspring.plans import (
    projects,
)


def test_odd_tables_exercise_the_edges(data_root):
    con = duck(f"{data_root}/odd")
    assert con.execute("SELECT count(*) FROM survey_locations WHERE province_name IS NULL").fetchall()[0][0] > 0
    assert con.execute(
        "SELECT count(*) FROM (SELECT record_id FROM survey_visits GROUP BY 1 HAVING count(*) > 1)"
    ).fetchall()[0][0] > 0
