"""Column expressions shared by the operators: path parsing, text cleanup, key splitting."""

from genehood.functions.keys import protein_ordinal, protein_scaffold, split_protein_key
from genehood.functions.paths import file_name, genome_of_path
from genehood.functions.text import is_blank, rstrip_ws, strip_ws

__all__ = [
    "file_name", "genome_of_path", "is_blank", "protein_ordinal", "protein_scaffold",
    "rstrip_ws", "split_protein_key", "strip_ws",
]
