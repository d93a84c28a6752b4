"""Jobs that turn a raw document corpus into training data: language ID, line and
document deduplication, source mixing, packing, token files, fingerprints,
embedding deduplication, sharding and license scans."""
