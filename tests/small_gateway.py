"""One hour of synthetic gateway traffic, small enough to verify every result by hand."""

from tests.support import Flow, at, epoch_seconds_at

ONE_HOUR_WINDOW = {"start": epoch_seconds_at(), "end": epoch_seconds_at(hours=1)}

TABLES = {
    "customers": [
        (1, "Acme"),
        (2, ""),
        (4, 'Quote "Co"'),
        (5, "Zeta"),
        (6, "Runner Up"),
        (7, "Idle"),
    ],
    "regions": [(1, "One", "North"), (2, "Two", "South")],
    "drop_reasons": [
        ("R3", "Customer Configuration Not Complete"),
        ("R4", "ETP Issues"),
        ("R5", "Client/Application Issues"),
        ("R6", "upstream ORIGIN issues"),
        ("R7", "Valid Policy Drops"),
        ("R8", "ETP Issues; Origin Issues"),
    ],
    "flow_agg": [
        Flow(at(minutes=0), 1, 600, False, "", "tlsd"),
        Flow(at(minutes=15), 1, 200, True, "R3"),
        Flow(at(minutes=30), 1, 100, True, "", "proxy,TLSD"),
        Flow(at(minutes=45), 1, 50, True, "", None),
        Flow(at(minutes=60), 1, 50, True, "R7", region_code="2"),
        Flow(at(minutes=75), 1, 9999, True, "R7"),
        Flow(at(minutes=0), 2, 775, False, "R7"),
        Flow(at(minutes=15), 2, 25, True, "R8"),
        Flow(at(minutes=15), 3, 400, True, "R9", "tlsd"),
        Flow(at(minutes=30), 3, 200, True, "R5", region_code="x"),
        Flow(at(minutes=30), 4, 300, True, None, "tlsd"),
        Flow(at(minutes=45), 4, 50, True, "R6", region_code=None),
        Flow(at(minutes=45), 4, 50, None, "R6"),
        Flow(at(minutes=45), 5, 100, False, ""),
        Flow(at(minutes=45), 6, 100, True, "R4"),
        Flow(at(minutes=-15), 6, 5000, False, ""),
        Flow(at(minutes=45), 7, 0, True, "R4"),
    ],
}

EXPECTED_REPORT = (
    "From: 2024-01-01 00:00:00 To: 2024-01-01 01:00:00\n\n"
    "Top Customer Drops(By highest flows): \n\n"
    "Acme : 400/1000 : 40% \n"
    " 2 : 25/800 : 3.12% \n"
    " 3 : 600/600 : 100% \n"
    ' Quote "Co" : 350/400 : 87.5% \n'
    " Zeta : 0/100 : 0% \n\n"
    "Acme \n\n"
    " Customer Configuration Issues \n 200:20% \n\n"
    " ETP Issues - Unknown issues \n 150:15% \n\n"
    " ETP Potential MITM Issues \n 100:10% \n\n"
    "2 \n\n"
    " ETP Issues - Known issues \n 25:3.12% \n\n"
    " Origin Issues \n 25:3.12% \n\n"
    " Customer Configuration Issues \n 0:0% \n\n"
    "3 \n\n"
    " Client/Application Issues \n 200:33.33% \n\n"
    " Customer Configuration Issues \n 0:0% \n\n"
    " ETP Issues - Known issues \n 0:0% \n\n"
    'Quote "Co" \n\n'
    " Origin Issues \n 50:12.5% \n\n"
    " Customer Configuration Issues \n 0:0% \n\n"
    " ETP Issues - Known issues \n 0:0% \n\n"
    "Zeta \n\n"
    " Customer Configuration Issues \n 0:0% \n\n"
    " ETP Issues - Known issues \n 0:0% \n\n"
    " ETP Issues - Unknown issues \n 0:0% \n\n"
)
