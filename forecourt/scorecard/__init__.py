"""Management reports built on the daily close: lookback period KPIs, trends and the balanced scorecard."""
