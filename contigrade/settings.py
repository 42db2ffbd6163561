"""Default job thresholds and workflow run settings."""

from dataclasses import dataclass

# Marker sets that every assembly is scored against.
LINEAGES = ("embryophyta_odb10", "viridiplantae_odb10")
# Prefix for renamed sequence ids when the manifest does not specify one.
DEFAULT_PREFIX = "Sp"
# Shorter contigs are excluded from contiguity statistics.
MIN_CONTIG_BP = 500
# Protein hits with a higher e-value are not considered significant.
MAX_EVALUE = 1e-5
# Minimum score for a transcript to be classified as protein-coding.
MIN_CODING_SCORE = 0.5
# Annotation QC analyses, mapped to the tables each requires in addition to genomes and annotations.
ANALYSES = {
    "gene_models": (),
    "utrs": (),
    "complete_models": (),
    "markers": ("markers", "marker_hits"),
    "coding": ("transcript_calls",),
    "transposons": ("transcript_calls",),
    "taxonomy": ("taxa", "protein_hits"),
    "homology": ("protein_hits",),
}
# Protein databases used as evidence in the homology analysis.
DB_TAGS = ("TREMBL", "SWISSPROT")
# Carbon footprint model: power draw per active core, and the global average carbon intensity of electricity.
WATTS_PER_CORE = 10.0
CO2_G_PER_KWH = 475.0
PLOT_FORMATS = ("svg", "html")


@dataclass(frozen=True)
class RunSettings:
    """Analysis and output settings for a full workflow run."""

    layout: str = "flat"
    lineages: tuple[str, ...] = LINEAGES
    default_prefix: str = DEFAULT_PREFIX
    min_contig_bp: int = MIN_CONTIG_BP
    annotation_qc: bool = True
    # Whether to also write the FASTA and GFF3 with their original ids to each sample's directory.
    keep_source: bool = False
    # Counting complete models is opt-in: it splices every transcript, which requires a second scan of the genomes.
    analyses: tuple[str, ...] = ("gene_models", "utrs", "markers")
    db_tags: tuple[str, ...] = DB_TAGS
    # Absolute, or relative to the output root. The default depends on the layout.
    report_dir: str | None = None
    plot_format: str = "svg"
    watts_per_core: float = WATTS_PER_CORE
    co2_g_per_kwh: float = CO2_G_PER_KWH

    def __post_init__(self) -> None:
        if self.plot_format not in PLOT_FORMATS:
            raise ValueError(
                f"Unknown plot format {self.plot_format}; choose from {PLOT_FORMATS}"
            )
