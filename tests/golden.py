"""A thirteen-payment warehouse in which each row exercises one rule.

The rows are made up for the tests; names, states and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerscope.sources.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PROJECT, FACT_PAYMENT

D = Decimal
T0 = dt.datetime(2020, 1, 1)

CUSTOMERS = [  # key, name, segment
    (1, "Acme", "retail"),
    (2, "Birch", "bank"),
    (3, "Cobalt", "N/A"),
    (4, "Dune", "retail"),
]
PROJECTS = [  # key, state, margin
    (10, "Entregado", D("200.00")),
    (11, "Entregado", D("500.00")),
    (12, "En proceso", D("300.00")),
    (13, "Entregado", None),
    (14, "Entregado", D("900.00")),
]
DATES = [  # key, year, month, month name
    (0, 0, 0, "N/A"),
    (20220115, 2022, 1, "January"),
    (20220310, 2022, 3, "March"),
    (20230120, 2023, 1, "January"),
    (20230605, 2023, 6, "June"),
]
PAYMENTS = [  # key, customer, project, date key, amount
    (1, 1, 10, 20220115, D("1000.00")),   # ordinary
    (2, 1, 10, 20220115, D("1000.00")),   # equal to 1 once keys are dropped
    (3, 1, 10, 20230120, D("800.00")),    # same project and month in another year
    (4, 2, 11, 20220310, D("2000.00")),   # ordinary
    (5, 2, 12, 20230120, D("1000.00")),   # not delivered
    (6, 2, 12, 20220310, D("100.00")),    # outlier at 300 percent
    (7, 3, 11, 20230120, D("2500.00")),   # customer with a placeholder segment
    (8, 99, 11, 20220310, D("1250.00")),  # unknown customer, still counted by the reports
    (9, 1, 99, 20220115, D("700.00")),    # unknown project
    (10, 1, 10, 0, D("400.00")),          # unknown date (year 0)
    (11, 2, 13, 20230605, D("600.00")),   # null margin
    (12, 2, 11, 20230120, None),          # null amount
    (13, 1, 11, 20991231, D("900.00")),   # date missing from the calendar
]


def _rows(schema, values_by_name):
    return [tuple(v.get(f.name) for f in schema.fields) for v in values_by_name]


def write_golden(spark, folder: str) -> str:
    """Write the four tables as Parquet under ``folder`` and return it."""
    fact = _rows(FACT_PAYMENT, [dict(payment_key=k, customer_key=c, project_key=p, payment_date_key=d,
                                     payment_amount=a, lineage_key=1, source_key=f"PAY-{k}")
                                for k, c, p, d, a in PAYMENTS])
    customers = _rows(DIM_CUSTOMER, [dict(customer_key=k, source_customer_key=f"CRM-{k}", customer_name=n,
                                          customer_segment=s, valid_from=T0, lineage_key=2)
                                     for k, n, s in CUSTOMERS])
    projects = _rows(DIM_PROJECT, [dict(project_key=k, source_project_key=f"PRJ-{k}", project_name=f"P{k}",
                                        project_state=s, project_profit_margin=m, valid_from=T0,
                                        lineage_key=3)
                                   for k, s, m in PROJECTS])
    dates = []
    for k, y, m, name in DATES:
        full = None if k == 0 else dt.date(y, m, int(str(k)[-2:]))
        dates.append(dict(date_key=k, full_date=full, day_number=0 if k == 0 else full.day,
                          day_suffix="N/A", weekday=0, weekday_name="N/A", weekday_name_short="N/A",
                          weekday_name_first_letter="N/A", day_of_year=0, week_of_month=0, week_of_year=0,
                          month=m, month_name=name, month_name_short=name[:3],
                          month_name_first_letter=name[:1], quarter=0, quarter_name="N/A", year=y,
                          mmyyyy="N/A", month_year="N/A", is_weekend=False, is_holiday=False))
    tables = {"fact_payment": (FACT_PAYMENT, fact), "dim_customer": (DIM_CUSTOMER, customers),
              "dim_project": (DIM_PROJECT, projects), "dim_date": (DIM_DATE, _rows(DIM_DATE, dates))}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
