"""End-to-end jobs that read a folder of tables and return a DataFrame, plus sinks."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def query_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name.

    Each file reads the tables as views named after them and is an
    independent statement of the job's result, used to test the Spark jobs.
    """
    sql = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
    # Files written by the sinks and read back hold exactly the rows of the job written.
    sql["write_reports"] = sql["daily_screen"]
    sql["write_snapshot"] = sql["fundamentals_snapshot"]
    return sql
