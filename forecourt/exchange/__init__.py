"""The official USD/COP exchange rate: feed parsing, daily rates and currency conversion."""
