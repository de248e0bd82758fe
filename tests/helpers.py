import math

import duckdb

RAW = ["courses", "vle", "assessments", "student_info", "student_registration", "student_assessment", "student_vle"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm_rows(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(a, b, tol=1e-6):
    a, b = norm_rows(a), norm_rows(b)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert abs(u - w) <= tol * max(1.0, abs(u), abs(w)), (x, y)
            else:
                assert u == w, (x, y)
