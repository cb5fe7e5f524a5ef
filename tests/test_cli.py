import datetime
import re
from pathlib import Path

from shoptrail.cli import build_parser, main
from shoptrail.jobs import JOBS
from tests.support import make_action, rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_saves_output(spark, shop, output_dir):
    data_dir = shop(user_info=[{"user_id": user_id} for user_id in range(5)])
    main(
        [
            "user_info_page",
            "--data-dir",
            data_dir,
            "--offset",
            "1",
            "--limit",
            "2",
            "--save",
            output_dir,
        ]
    )
    assert rows(spark.read.parquet(output_dir), "user_id") == [(1,), (2,)]


def test_reporting_date_defaults_to_today(spark, shop, output_dir):
    today = datetime.date.today()
    data_dir = shop(
        user_visit_action=[make_action("a", date=str(today), click_category_id=5)]
    )
    main(["category_today_vs_yesterday", "--data-dir", data_dir, "--save", output_dir])
    assert spark.read.parquet(output_dir).first().today in {
        str(today),
        str(datetime.date.today()),
    }
