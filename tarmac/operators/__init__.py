"""DataFrame operators: quarantine rules, integrity checks, numbering and profiles."""
