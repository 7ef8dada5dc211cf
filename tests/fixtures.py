"""Small hand-made inputs with results worked out by hand.

The people, friendships and accesses below are made up for the tests. They
cover padding (Dee is unpadded), shared names (two Bens), a repeated edge,
IDs without a profile (8 and 9), self-visits, the five-day boundary, a
rounding tie and negative times.
"""

from __future__ import annotations

import os

PROFILE_LINES = """\
1,Ada,British   ,44,Chess
2,Ben,French    ,33,Rowing
3,Cy,British   ,44,Baking
4,Dee,British,44,Golf
5,Eli,German    ,49,Chess
6,Ben,French    ,33,Piano
"""

FRIENDSHIP_LINES = """\
1,1,2,school
2,1,3,work
3,1,3,club
4,1,4,work
5,2,1,school
6,2,3,club
7,3,1,work
8,3,2,club
9,3,9,online
10,4,1,work
11,8,1,online
12,8,2,online
"""

ACCESS_LINES = """\
1,1,2,1,100
2,1,2,2,900000
3,1,5,1,200
4,2,1,1,568000
5,2,9,1,300
6,3,3,1,568001
7,3,3,1,50
8,3,9,1,60
9,4,9,1,566704
10,5,9,1,-9000
11,5,1,1,-20000
"""


def write_lines(folder: str, name: str, text: str) -> str:
    """Write ``text`` as one headerless file in a new sub-folder and return the folder."""
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-00000.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path
