"""Column expressions shared by the jobs: phones, numbers, JSON, text, request paths and ordering."""
