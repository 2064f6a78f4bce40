"""Domain-agnostic table operations: change detection, publishing and ordered scans."""
