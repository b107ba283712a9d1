"""Stage and audit scoped, effective-dated price rules, and apply them to sales."""
