"""Archive jobs against a plain zipfile + json reading of the same archives."""

import datetime as dt
import io
import json
import os
import zipfile
from collections import Counter

import duckdb

from tests.oracle import data_dir
from wattline.plans.archives import member_index_rows, reference_rows
from wattline.sources.tables import read_table

ISSUE_HOUR = {"ens": 12, "ensext": 0}


def brute_members(folder):
    con = duckdb.connect()
    rows = con.execute(f"select zone, product, month, content from read_parquet('{os.path.join(folder, 'forecast_archives.parquet')}')").fetchall()
    seen, out = set(), []
    for zone, product, month, content in rows:
        key = (zone, product, month, bytes(content))
        if key in seen:
            continue
        seen.add(key)
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for name in z.namelist():
                out.append((zone, product, name, json.loads(z.read(name))))
    return out


def test_member_index_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    want = Counter()
    for zone, product, name, doc in brute_members(folder):
        code, stamp = name.split("_")[0], name.split("_")[1][:12]
        want[(zone, product, name, int(code), dt.datetime.strptime(stamp, "%Y%m%d%H%M"), "post" in name,
              len(doc["data"]))] += 1
    got = Counter(tuple(r) for r in member_index_rows(read_table(spark, folder, "forecast_archives")).collect())
    assert got == want


def test_reference_day_bands_match_brute_force(spark):
    folder = data_dir("sf0.01")
    bands = {}
    for zone, product, name, doc in brute_members(folder):
        if "post" in name:
            continue
        issue = dt.datetime.strptime(name.split("_")[1][:12], "%Y%m%d%H%M")
        if issue.hour != ISSUE_HOUR[product] or issue.minute:
            continue
        ref = issue.date() + dt.timedelta(days=1)
        for rec in doc["data"]:
            t = dt.datetime.strptime(rec["From yyyy-mm-dd hh:mm"], "%Y-%m-%d %H:%M")
            if ref <= t.date() <= ref + dt.timedelta(days=4):
                cell = bands.setdefault((ref, zone, t), {})
                cell[product] = (rec["Bottom"], rec["Average"], rec["Top"])
    want = {}
    for (ref, zone, t), cell in bands.items():
        ens = cell.get("ens", (None,) * 3)
        ext = cell.get("ensext", (None,) * 3)
        want[(ref, zone, t)] = (*ens, *ext, (t.date() - ref).days + 1)
    rows = reference_rows(read_table(spark, folder, "forecast_archives")).collect()
    got = {(r["ref_day"], r["zone"], r["date"]): (r["forecast_ens_low"], r["forecast_ens_avg"], r["forecast_ens_high"],
                                                  r["forecast_ensext_low"], r["forecast_ensext_avg"],
                                                  r["forecast_ensext_high"], r["lead_day"]) for r in rows}
    assert len(rows) == len(got)
    assert got == want
