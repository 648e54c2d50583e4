"""Machine learning models that impute missing master data: prices, spare flags, attributes and parts."""
