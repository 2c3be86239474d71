import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from tests.shop import write_rows
from tillbook import cli
from tillbook.catalog import JOBS, parse_settings, get_job_settings
from tillbook.plans.releases import Releases


@pytest.mark.parametrize("password", [{}, {"DB_PASSWORD": ""}])
def test_missing_password_fails_before_spark_starts(password):
    environment = {
        key: value for key, value in os.environ.items() if key != "DB_PASSWORD"
    }
    process = subprocess.run(
        [
            sys.executable,
            "-m",
            "tillbook",
            "analytics",
            "--raw",
            "nowhere",
            "--target",
            "jdbc:derby:memory:unused",
        ],
        env={**environment, **password, "JAVA_HOME": os.devnull},
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
    )
    assert process.returncode == 1
    assert (
        process.stderr
        == "tillbook: Set the environment variable DB_PASSWORD to use a database target.\n"
    )


def test_export_analytics_and_audit_end_to_end(spark, shop, output, capsys):
    long_name = "DES-" + "x" * 200
    shop.product(1, long_name)
    shop.sale("12.50")
    assert (
        cli.main(
            [
                "export",
                "--data",
                shop.save(),
                "--destination",
                output,
                "--prefix",
                "raw",
            ]
        )
        == 0
    )
    assert cli.main(["audit", "--target", f"{output}/results"]) == 1
    assert "consulta_a_top_productos" in capsys.readouterr().err

    assert (
        cli.main(
            ["analytics", "--raw", f"{output}/raw", "--target", f"{output}/results"]
        )
        == 0
    )
    assert cli.main(["audit", "--target", f"{output}/results"]) == 0
    assert long_name in capsys.readouterr().out


def test_run_writes_job_result_to_target(spark, shop, output):
    shop.sale(3)
    assert (
        cli.main(["run", "order_totals", "--data", shop.save(), "--target", output])
        == 0
    )
    assert spark.read.parquet(f"{output}/order_totals").first().total == 3
    assert (
        cli.main(["run", "order_totals", "--data", shop.save(), "--output", output])
        == 1
    )


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_describe_output_parses_to_default_settings(capsys):
    for name, job in JOBS.items():
        assert cli.main(["describe", name]) == 0
        setting_args = re.findall(
            r"^--set '(.*)'$", capsys.readouterr().out, re.MULTILINE
        )
        assert parse_settings(job, setting_args) == {
            key: setting.default for key, setting in get_job_settings(job).items()
        }


def test_run_applies_valid_settings_and_rejects_invalid_ones(
    spark, shop, output, capsys
):
    for product in range(5):
        shop.sale(product, product=product)
    run_args = [
        "run",
        "top_products_daily",
        "--data",
        shop.save(),
        "--target",
        output,
        "--set",
    ]
    assert cli.main([*run_args, "k=2"]) == 0
    assert spark.read.parquet(f"{output}/top_products_daily").count() == 2
    assert (
        cli.main([*run_args, "k=few"]) == 1
        and "its default is 10" in capsys.readouterr().err
    )
    assert (
        cli.main([*run_args, "top=2"]) == 1 and "It has: k" in capsys.readouterr().err
    )


def test_follow_resumes_from_checkpoint(spark, shop, output, tmp_path):
    shop.sale(3)
    shop.sale(4)
    follow_args = [
        "follow",
        "stream_top_products",
        "--landing",
        str(tmp_path),
        "--output",
        output,
    ]
    assert cli.main(follow_args) == 1
    for batch_id, line in enumerate(shop.rows["order_items"]):
        write_rows(
            tmp_path / "order_items" / str(batch_id) / "rows.parquet",
            "order_items",
            [line],
        )
        assert cli.main([*follow_args, "--data", shop.save()]) == 0
    assert spark.read.parquet(f"{output}/top_products").first().importe_total == 7


def test_rejects_already_published_release(spark, output, capsys):
    Releases(spark, output).publish(7, {"a": spark.range(1)})
    assert (
        cli.main(
            ["analytics", "--raw", "never read", "--target", output, "--release", "7"]
        )
        == 1
    )
    assert "Release 7 is already published" in capsys.readouterr().err
