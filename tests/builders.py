"""Build small input tables from Python rows, with the declared schemas.

Every company, account, voucher and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from ledgerlens.sources.schemas import (CHART_ACCOUNTS, COMPANIES, EXCHANGE_RATES, FISCAL_YEARS,
                                        GL_POSTINGS)
from ledgerlens.sources.tables import Tables

_ids = itertools.count(1)


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def posting(company, account, day, debit=0, credit=0, **extra):
    """One ledger line; amounts as numbers, day as an ISO date."""
    from decimal import Decimal
    stamp = dt.datetime.fromisoformat(day + "T12:00:00")
    row = dict(entry_id=next(_ids), company=company, account=account,
               posting_date=dt.date.fromisoformat(day),
               debit=None if debit is None else Decimal(str(debit)).quantize(Decimal("0.01")),
               credit=None if credit is None else Decimal(str(credit)).quantize(Decimal("0.01")),
               voucher_type="Journal Entry", voucher_no=f"JV-{next(_ids)}", is_cancelled=False,
               created_at=stamp, modified=stamp)
    row.update(extra)
    return row


def account(company, account, parent, root_type, is_group, schedule=None, name=None):
    return dict(company=company, account=account, account_name=name or account,
                account_number=account.split()[0], parent_account=parent, root_type=root_type,
                is_group=is_group, schedule=schedule, account_currency="PHP", disabled=False,
                modified=dt.datetime(2020, 1, 1))


def calendar_years(company, first, last):
    return [dict(fiscal_year=str(y), company=company, year_start_date=dt.date(y, 1, 1),
                 year_end_date=dt.date(y, 12, 31), is_short_year=False, disabled=False)
            for y in range(first, last + 1)]


def company(name, currency="PHP", parent=None, is_group=False, book=None):
    return dict(company=name, abbr=name[:3].upper(), parent_company=parent, is_group=is_group,
                default_currency=currency, default_finance_book=book, country="PH",
                tax_id="000", created_at=dt.datetime(2015, 1, 1))


def tables(spark, gl, chart, companies, fiscal_years, rates=()):
    return Tables(gl=frame(spark, GL_POSTINGS, gl), chart=frame(spark, CHART_ACCOUNTS, chart),
                  companies=frame(spark, COMPANIES, companies),
                  fiscal_years=frame(spark, FISCAL_YEARS, fiscal_years),
                  rates=frame(spark, EXCHANGE_RATES, list(rates)))
