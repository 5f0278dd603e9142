"""Column expressions shared by the jobs; all JVM-side except ``nfc_trim``."""
